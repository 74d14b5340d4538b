"""File format that stores token ids as compressed bit planes or byte planes.

Token ids are split into fixed-size chunks. Each chunk is transposed into planes that group the bytes or bits of the
same significance, and each plane is compressed independently with Zstandard. All integers are little-endian.

    planes          ordered by chunk, least significant plane first
    chunk index     int64: start offset of each plane, followed by the end offset of the last one
    document index  two int64 values per document: document id and token count
    trailer         token count, document count, chunk size (int64); bytes per id, bits per plane (uint8); magic
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<qqqBB8s"
_INDEX_TYPE = np.dtype("<i8")


@dataclass(frozen=True)
class PlaneLayout:
    """Chunk size and plane width of a plane file.

    Byte planes (``plane_bits=8``) suit Zstandard's byte-wise entropy coder; bit planes (1) suit small ids.
    """

    chunk_ids: int = 2**16
    plane_bits: int = 8

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError("A plane has 1 or 8 bits, and a chunk at least one id.")

    def transpose(self, token_ids: np.ndarray) -> np.ndarray:
        """Transpose token ids into a byte matrix with one row per plane."""
        planes = token_ids.view(np.uint8).reshape(len(token_ids), -1).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def restore(self, planes: np.ndarray, n_ids: int) -> np.ndarray:
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
            )
        return np.ascontiguousarray(planes.T).view(f"<u{len(planes)}").ravel()


class PlaneWriter:
    """Appends documents to a stream, buffering less than one chunk of token ids between calls."""

    def __init__(self, stream: pa.NativeFile, id_dtype: np.dtype, layout: PlaneLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, id_dtype)
        self._plane_offsets = [0]
        self._documents: list[np.ndarray] = []
        self.n_ids = self.n_documents = 0

    def add(
        self, doc_ids: np.ndarray, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._documents.append(
            np.column_stack([doc_ids, token_counts]).astype(_INDEX_TYPE)
        )
        self.n_ids += len(token_ids)
        self.n_documents += len(doc_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        for index in (np.array(self._plane_offsets, _INDEX_TYPE), *self._documents):
            self._stream.write(index.tobytes())
        layout_fields = (
            self._layout.chunk_ids,
            self._waiting.itemsize,
            self._layout.plane_bits,
        )
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT, self.n_ids, self.n_documents, *layout_fields, MAGIC
            )
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in self._layout.transpose(chunk):
            self._plane_offsets.append(
                self._plane_offsets[-1]
                + self._stream.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Random-access reader for a plane file. Loads only the requested chunks."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("This is not a complete file of id planes.")
        self.n_ids, n_documents, chunk_size, bytes_per_id, plane_bits, _ = (
            struct.unpack(_TRAILER_FORMAT, trailer)
        )
        self._layout = PlaneLayout(chunk_size, plane_bits)
        self._n_planes = 8 * bytes_per_id // plane_bits
        n_offsets = -(-self.n_ids // chunk_size) * self._n_planes + 1
        index_bytes = (n_offsets + 2 * n_documents) * _INDEX_TYPE.itemsize
        indexes = np.frombuffer(
            file.read_at(index_bytes, trailer_offset - index_bytes), _INDEX_TYPE
        )
        self._plane_offsets = indexes[:n_offsets]
        self.doc_ids, self.counts = indexes[n_offsets:].reshape(-1, 2).T

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``. The range must not be empty."""
        first_chunk, offset = divmod(start, self._layout.chunk_ids)
        chunks = self._chunks(
            range(first_chunk, (stop - 1) // self._layout.chunk_ids + 1)
        )
        return np.concatenate(list(chunks))[offset : offset + stop - start]

    def _chunks(self, chunk_indices: range) -> Iterator[np.ndarray]:
        decompressor = zstandard.ZstdDecompressor()
        chunk_size = self._layout.chunk_ids
        for chunk_index in chunk_indices:
            offsets = self._plane_offsets[chunk_index * self._n_planes :][
                : self._n_planes + 1
            ]
            compressed = np.frombuffer(
                self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
            )
            planes = b"".join(
                map(
                    decompressor.decompress,
                    np.split(compressed, offsets[1:-1] - offsets[0]),
                )
            )
            planes = np.frombuffer(planes, np.uint8).reshape(self._n_planes, -1)
            yield self._layout.restore(
                planes, min(chunk_size, self.n_ids - chunk_index * chunk_size)
            )
