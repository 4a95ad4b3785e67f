"""Standard token signatures: the fungible (ERC-777, a superset of ERC-20),
non-fungible (ERC-721) and multi-token (ERC-1155) interfaces.

These are the interfaces' published declarations, after merging the three in that
order with the first definition of a selector winning. Argument names matter: a
call decoded with a standard signature gets these names. ``*`` marks an indexed
event argument.
"""

from __future__ import annotations

import json
import re

# Methods of the fungible token interface.
FUNGIBLE_METHODS = """
allowance(address holder, address spender)
approve(address spender, uint256 value)
authorizeOperator(address operator)
balanceOf(address tokenHolder)
burn(uint256 amount, bytes data)
decimals()
defaultOperators()
granularity()
isOperatorFor(address operator, address tokenHolder)
name()
operatorBurn(address account, uint256 amount, bytes data, bytes operatorData)
operatorSend(address sender, address recipient, uint256 amount, bytes data, bytes operatorData)
revokeOperator(address operator)
send(address recipient, uint256 amount, bytes data)
symbol()
totalSupply()
transfer(address recipient, uint256 amount)
transferFrom(address holder, address recipient, uint256 amount)
"""

# Methods the non-fungible interface adds.
NON_FUNGIBLE_METHODS = """
getApproved(uint256 tokenId)
isApprovedForAll(address owner, address operator)
ownerOf(uint256 tokenId)
safeTransferFrom(address from, address to, uint256 tokenId)
safeTransferFrom(address from, address to, uint256 tokenId, bytes _data)
setApprovalForAll(address operator, bool approved)
supportsInterface(bytes4 interfaceId)
tokenURI(uint256 tokenId)
"""

# Methods the multi-token interface adds.
MULTI_TOKEN_METHODS = """
balanceOf(address account, uint256 id)
balanceOfBatch(address[] accounts, uint256[] ids)
safeBatchTransferFrom(address from, address to, uint256[] ids, uint256[] amounts, bytes data)
safeTransferFrom(address from, address to, uint256 id, uint256 amount, bytes data)
uri(uint256)
"""

# Events of the three interfaces, after the merge.
STANDARD_EVENTS = """
Transfer(address* from, address* to, uint256 value)
Approval(address* owner, address* spender, uint256 value)
Sent(address* operator, address* from, address* to, uint256 amount, bytes data, bytes operatorData)
Minted(address* operator, address* to, uint256 amount, bytes data, bytes operatorData)
Burned(address* operator, address* from, uint256 amount, bytes data, bytes operatorData)
AuthorizedOperator(address* operator, address* tokenHolder)
RevokedOperator(address* operator, address* tokenHolder)
ApprovalForAll(address* owner, address* operator, bool approved)
TransferSingle(address* operator, address* from, address* to, uint256 id, uint256 value)
TransferBatch(address* operator, address* from, address* to, uint256[] ids, uint256[] values)
URI(string value, uint256* id)
"""

_LINE = re.compile(r"^(\w+)\((.*)\)$")


def _parse(line: str) -> tuple[str, list[dict]]:
    m = _LINE.match(line.strip())
    if not m:
        raise ValueError(f"not a declaration: {line!r}")
    name, args = m.group(1), m.group(2).strip()
    inputs = []
    for arg in [a.strip() for a in args.split(",")] if args else []:
        parts = arg.split()
        typ = parts[0]
        indexed = typ.endswith("*")
        inputs.append(
            {
                "name": parts[1] if len(parts) > 1 else "",
                "type": typ.rstrip("*"),
                "indexed": indexed,
            }
        )
    return name, inputs


def standard_entries() -> list[dict]:
    """ABI entries (type, name, inputs as JSON text) of the standard signatures."""
    out = []
    for block, kind in (
        (FUNGIBLE_METHODS, "function"),
        (NON_FUNGIBLE_METHODS, "function"),
        (MULTI_TOKEN_METHODS, "function"),
        (STANDARD_EVENTS, "event"),
    ):
        for line in block.strip().splitlines():
            name, inputs = _parse(line)
            out.append({"type": kind, "name": name, "inputs": json.dumps(inputs, separators=(",", ":"))})
    return out
