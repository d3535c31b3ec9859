"""Compression codecs that let multiple tasks write one text file in parallel.

Text is compressed into independent *members*, which a single task then concatenates. For gzip, bzip2, xz and
Zstandard, the concatenation is already a valid file, and a tar archive only adds a header and a trailer member. A zip
entry is a single deflate stream, so each member is flushed to a byte boundary instead of being finalized, and the
members' checksums are combined.

Gzip, xz and Zstandard are normally not splittable. Here each member holds whole lines and is followed by a sync marker
(``seam``) of two empty members. Other tools decompress the marker to nothing, but a scan can split the file there.
"""

import bz2
import gzip
import io
import lzma
import struct
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from textvane.errors import InputError

_BLOCK_BYTES = 2**20


class CompressedMember(NamedTuple):
    """Compressed ``data``, with the ``size`` and CRC-32 of the uncompressed text."""

    data: bytes
    size: int
    crc: int


class Codec:
    """Plain-text codec and base class for the others. Every complete file ends with its codec's ``last_byte``."""

    suffix, last_byte = "", b"\n"
    # Whether Spark's text reader decompresses the format natively.
    built_in = True
    # Whether the header stores the uncompressed size. If so, all members are first passed without their data.
    states_size = False
    seam = b""

    def member(self, text: bytes) -> CompressedMember:
        """Compress one chunk of a file."""
        return CompressedMember(self._pack(text), len(text), zlib.crc32(text))

    def join(
        self, members: Iterable[CompressedMember], file_name: str
    ) -> Iterator[bytes]:
        """Concatenate the members into a complete file and yield its bytes."""
        yield from (member.data for member in members)
        yield self._pack(b"")

    def unpack(self, stream: BinaryIO) -> Iterator[bytes]:
        """Decompress a file into blocks of bounded size."""
        return iter(partial(self._open(stream).read, _BLOCK_BYTES), b"")

    def _open(self, stream: BinaryIO) -> BinaryIO:
        return stream

    def _pack(self, text: bytes) -> bytes:
        return text


class _SplittableCodec(Codec):
    def __init__(self) -> None:
        self.seam = 2 * self._pack(b"")

    def join(
        self, members: Iterable[CompressedMember], file_name: str
    ) -> Iterator[bytes]:
        return (member.data + self.seam for member in members)


class _Gzip(_SplittableCodec):
    suffix, last_byte = ".gz", b"\0"

    def _open(self, stream: BinaryIO) -> BinaryIO:
        return gzip.open(stream)

    def _pack(self, text: bytes) -> bytes:
        return gzip.compress(text, 6, mtime=0)


class _Bzip2(Codec):
    suffix, last_byte = ".bz2", b"\0"

    def _open(self, stream: BinaryIO) -> BinaryIO:
        return bz2.open(stream)

    def _pack(self, text: bytes) -> bytes:
        return bz2.compress(text)


class _Xz(_SplittableCodec):
    suffix, last_byte, built_in = ".xz", b"Z", False

    def _open(self, stream: BinaryIO) -> BinaryIO:
        return lzma.open(stream)

    def _pack(self, text: bytes) -> bytes:
        return lzma.compress(text, preset=4)


class _Zstandard(_SplittableCodec):
    suffix, last_byte, built_in = ".zst", b"\0", False

    def _open(self, stream: BinaryIO) -> BinaryIO:
        return pa.CompressedInputStream(pa.PythonFile(stream, "r"), "zstd")

    def _pack(self, text: bytes) -> bytes:
        return pa.Codec("zstd", 3).compress(text, asbytes=True)


class _Tar(Codec):
    """A single-file tar archive, compressed as a whole with another codec."""

    built_in, states_size = False, True

    def __init__(self, packing: Codec) -> None:
        self.suffix = f".tar{packing.suffix}"
        self.last_byte = packing.last_byte
        self._packing = packing

    def join(
        self, members: Iterable[CompressedMember], file_name: str
    ) -> Iterator[bytes]:
        entry = tarfile.TarInfo(_archive_entry_name(file_name, self.suffix))
        header = b""
        for member in members:
            if not member.data:
                entry.size += member.size
                continue
            if not header:
                header = entry.tobuf(tarfile.PAX_FORMAT, "utf-8")
                yield self._pack(header)
            yield member.data
        # Two zero blocks mark the end of the archive. The rest of the last record can be padded with any bytes.
        trailer = bytes(-entry.size % tarfile.BLOCKSIZE + 2 * tarfile.BLOCKSIZE)
        padding = (
            bytes(-(len(header) + entry.size + len(trailer) + 1) % tarfile.RECORDSIZE)
            + PLAIN.last_byte
        )
        yield self._pack(trailer + padding) + self._pack(b"")

    def unpack(self, stream: BinaryIO) -> Iterator[bytes]:
        tar_stream = as_stream(self._packing.unpack(stream))
        n_files = 0
        with tarfile.open(
            fileobj=tar_stream, mode="r|", bufsize=_BLOCK_BYTES
        ) as archive:
            for n_files, entry in enumerate(filter(tarfile.TarInfo.isfile, archive), 1):
                if n_files > 1:
                    raise InputError("the archive holds more than one file")
                yield from PLAIN.unpack(archive.extractfile(entry))
        if not n_files:
            raise InputError("the archive holds no file")
        # Drain the stream, because the outer codec only verifies its checksum at EOF.
        while tar_stream.read(_BLOCK_BYTES):
            pass

    def _pack(self, text: bytes) -> bytes:
        return self._packing._pack(text)


class _Zip(Codec):
    suffix, last_byte, built_in = ".zip", b"\0", False

    # Zip record signatures.
    _ENTRY, _SIZES, _DIRECTORY = b"PK\3\4", b"PK\7\x08", b"PK\1\2"
    _WIDE_END, _WIDE_END_PLACE, _END = b"PK\6\6", b"PK\6\7", b"PK\5\6"
    _STORED, _DEFLATED = 0, 8
    # At or above this size, the 32-bit field holds this sentinel and the value goes in a ZIP64 field.
    _TOO_WIDE = 2**32 - 1
    # Version 4.5; data descriptor and UTF-8 name flags; deflate method; dated 1 January 1980.
    _ENTRY_FACTS = struct.pack("<5H", 45, 0x808, _DEFLATED, 0, 33)

    def join(
        self, members: Iterable[CompressedMember], file_name: str
    ) -> Iterator[bytes]:
        name = _archive_entry_name(file_name, self.suffix).encode()
        header = (
            self._ENTRY + self._ENTRY_FACTS + struct.pack("<12xH2x", len(name)) + name
        )
        yield header
        last_block = zlib.compress(b"", wbits=-zlib.MAX_WBITS)
        crc, size, compressed_size = 0, 0, len(last_block)
        for member in members:
            yield member.data
            # CRC-32 is affine, so feeding zeros into the running checksum shifts it past this member.
            zeros = bytes(member.size)
            crc = zlib.crc32(zeros, crc) ^ zlib.crc32(zeros) ^ member.crc
            size = size + member.size
            compressed_size = compressed_size + len(member.data)
        yield last_block + self._closing_records(
            name, crc, size, compressed_size, len(header) + compressed_size
        )

    def unpack(self, stream: BinaryIO) -> Iterator[bytes]:
        signature, method, size, name_size, extra_size = struct.unpack(
            "<4s4xH12xI2H", stream.read(30).ljust(30)
        )
        if signature != self._ENTRY or method not in (self._STORED, self._DEFLATED):
            raise InputError("it is not a zip archive of a stored or deflated file")
        extra = stream.read(name_size + extra_size)[name_size:]
        if size == self._TOO_WIDE:
            (size,) = struct.unpack_from("<4xQ", extra, extra.index(b"\1\0\x10\0"))
        crc = 0
        inflater = zlib.decompressobj(-zlib.MAX_WBITS)
        while size if method == self._STORED else not inflater.eof:
            if method == self._STORED:
                text = chunk = stream.read(min(size, _BLOCK_BYTES))
                size -= len(text)
            else:
                chunk = inflater.unconsumed_tail or stream.read(_BLOCK_BYTES)
                text = inflater.decompress(chunk, _BLOCK_BYTES)
            if not (chunk or text):
                raise InputError("the archive is cut short")
            crc = zlib.crc32(text, crc)
            yield text
        # Only a data descriptor (at most 24 bytes) separates a single entry from the central directory,
        # which repeats the entry's checksum.
        _, found, directory = (inflater.unused_data + stream.read(44))[:44].partition(
            self._DIRECTORY
        )
        if not found or directory[12:16] != struct.pack("<I", crc):
            raise InputError("the archive is damaged or holds more than one file")

    def _pack(self, text: bytes) -> bytes:
        deflater = zlib.compressobj(wbits=-zlib.MAX_WBITS)
        return deflater.compress(text) + deflater.flush(zlib.Z_SYNC_FLUSH)

    def _closing_records(
        self, name: bytes, crc: int, size: int, compressed_size: int, offset: int
    ) -> bytes:
        is_zip64 = max(size, offset + 16) >= self._TOO_WIDE
        descriptor = self._SIZES + struct.pack(
            "<IQQ" if is_zip64 else "<III", crc, compressed_size, size
        )
        directory_offset = offset + len(descriptor)
        *sizes32, offset32 = (
            [self._TOO_WIDE] * 3
            if is_zip64
            else [compressed_size, size, directory_offset]
        )
        extra = struct.pack("<HHQQ", 1, 16, size, compressed_size) if is_zip64 else b""
        entry_fields = struct.pack("<3I2H14x", crc, *sizes32, len(name), len(extra))
        directory = (
            self._DIRECTORY
            + self._ENTRY_FACTS[:2]
            + self._ENTRY_FACTS
            + entry_fields
            + name
            + extra
        )
        zip64_end = self._WIDE_END + struct.pack(
            "<Q2H8x4Q", 44, 45, 45, 1, 1, len(directory), directory_offset
        )
        zip64_end += self._WIDE_END_PLACE + struct.pack(
            "<4xQI", directory_offset + len(directory), 1
        )
        end_record = self._END + struct.pack(
            "<4x2H2I2x", 1, 1, len(directory), offset32
        )
        return descriptor + directory + zip64_end * is_zip64 + end_record


PLAIN = Codec()
# The first match wins, so compound suffixes (.tar.gz) must precede the suffixes they end with (.gz).
CODECS = (
    *map(_Tar, (PLAIN, _Gzip(), _Bzip2(), _Xz())),
    _Gzip(),
    _Bzip2(),
    _Xz(),
    _Zstandard(),
    _Zip(),
)


def codec_of(file_name: str) -> Codec:
    """Return the codec for a file name's suffix (case-insensitive), defaulting to plain text."""
    return next(
        (codec for codec in CODECS if file_name.lower().endswith(codec.suffix)), PLAIN
    )


def as_stream(blocks: Iterable[bytes]) -> BinaryIO:
    """Wrap blocks of bytes in a readable, non-seekable stream."""
    return io.BufferedReader(_BlockReader(blocks), _BLOCK_BYTES)


def _archive_entry_name(file_name: str, suffix: str) -> str:
    return file_name.rpartition("/")[2][: -len(suffix)] or "text"


class _BlockReader(io.RawIOBase):
    def __init__(self, blocks: Iterable[bytes]) -> None:
        self._blocks = filter(None, blocks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._blocks, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size
