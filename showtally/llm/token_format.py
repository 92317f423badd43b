"""Binary format of a token file. All integers are little-endian.

    file   = "TOKHUF01", u32 checkpoint interval, u32 table size in bytes, table, block...
    table  = one code-length byte per token id, compressed with zlib
    block  = u32 CRC-32 of the rest, u32 document count, u64 payload size in bytes,
             document..., u64 bit offset of each checkpoint, payload
    document = i64 id, u8 id null flag, u32 token count

Decoding a block requires only the file header, and can start at any of the block's checkpoints.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from showtally.llm.huffman import HuffmanCode
from showtally.llm.tasks import sizes_to_offsets

_MAGIC = b"TOKHUF01"
_FILE_HEADER = struct.Struct("<8sII")
_CHECKSUM = struct.Struct("<I")
_BLOCK_HEADER = struct.Struct("<IQ")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?"), ("tokens", "<u4")])


def pack_file_header(code: HuffmanCode) -> bytes:
    """Serialize the file header, including the code length table."""
    table = zlib.compress(code.lengths.tobytes())
    return _FILE_HEADER.pack(_MAGIC, code.interval, len(table)) + table


def read_huffman_code(file: BinaryIO) -> HuffmanCode:
    """Read the Huffman code from the header. The file must be positioned at its start."""
    magic, interval, table_size = _FILE_HEADER.unpack(file.read(_FILE_HEADER.size))
    if magic != _MAGIC:
        raise ValueError("not a token file")
    return HuffmanCode(
        np.frombuffer(zlib.decompress(file.read(table_size)), np.uint8), interval
    )


def pack_block(
    code: HuffmanCode, doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
) -> bytes:
    """Serialize documents as one block. ``doc_offsets`` gives their boundaries in ``token_ids``."""
    documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    documents["id"], documents["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
    documents["tokens"] = np.diff(doc_offsets)
    payload, checkpoints = code.encode(token_ids)
    header = _BLOCK_HEADER.pack(len(documents), len(payload))
    body = b"".join(
        [header, documents.tobytes(), checkpoints.astype("<u8").tobytes(), payload]
    )
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def unpack_block(
    code: HuffmanCode, block: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Verify a block's checksum and return its document ids, token ids and document offsets."""
    body = memoryview(block)[_CHECKSUM.size :]
    if block[: _CHECKSUM.size] != _CHECKSUM.pack(zlib.crc32(body)):
        raise ValueError("a block of a token file is damaged")
    num_documents, payload_size = _BLOCK_HEADER.unpack_from(body)
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, num_documents, _BLOCK_HEADER.size)
    doc_offsets = sizes_to_offsets(documents["tokens"])
    num_checkpoints = -(-doc_offsets[-1] // code.interval)
    checkpoints = np.frombuffer(
        body, "<u8", num_checkpoints, _BLOCK_HEADER.size + documents.nbytes
    )
    token_ids = code.decode(
        body[len(body) - payload_size :], checkpoints, doc_offsets[-1]
    )
    return (
        pa.array(documents["id"].copy(), mask=documents["is_null"].copy()),
        token_ids,
        doc_offsets,
    )
