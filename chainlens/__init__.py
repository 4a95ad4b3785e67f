"""chainlens: Ethereum chain decoding and analytics as Spark DataFrame jobs.

Layout:

- ``functions``  column expressions (hex, addresses, arguments, calendar) and the
  small per-row helpers that Spark has no built-in for (Keccak-256, ABI codec).
- ``sources``    readers of raw node output and stored tables, and the sinks.
- ``operators``  DataFrame-to-DataFrame jobs: decoding, contracts, corrections,
  chain coverage, rollups, reports and flat views.
- ``plans``      named jobs that read a folder of tables and run one operator
  with its standard parameters.
- ``streaming``  Structured Streaming sources and continuous jobs.
"""

__version__ = "0.1.0"
