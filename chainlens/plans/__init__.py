"""Named jobs: each reads a folder of tables and runs one operator with its standard parameters."""
