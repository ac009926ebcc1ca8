"""Secret scans that also look inside encoded text.

Each layer of a text is searched for secrets and for encoded parts: percent
escapes, Unicode escapes, base64 (also wrapped into lines), and compressed data in
base64.  Decoded parts are new layers, until none is left; a layer seen before at its
place is not decoded again, so data that decodes to itself ends too.

A secret is reported where its outermost encoded form stands in the document.  So
layers of unescaped text know where their characters come from, while of what is
inside base64 only the kinds of secrets matter.  Such layers are bytes, whatever
their encoding; large ones lie in an unnamed temporary file, not in memory.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import mmap
import re
import tempfile
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shoplane.llm.batches import bound_batches

KINDS = ("assign", "access", "hex")
#: Data is decoded and unpacked in pieces of this size.
PIECE = 1 << 20
#: Larger layers are kept in a file.
IN_MEMORY = 16 << 20

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: A percent sign or backslash that was escaped again and again, which is undone at once.
_NESTED = r"%(?:25|5[Cc](?:u005[Cc])*u0025){2,}+|\\(?:u005[Cc]|u0025(?:25)*5[Cc]){2,}+"
_ESCAPES = re.compile(_NESTED + r"|(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})(?=([\x20\t]*(?:[\r\n]|\Z))?)")
_WORD = re.compile(r"[A-Z]?[a-z_-]*")

_ASSIGN_BYTES = re.compile(_ASSIGN.pattern.encode(), re.IGNORECASE)
_OTHER_BYTES = [(1, re.compile(_ACCESS.pattern.encode())), (2, re.compile(_HEX.pattern.encode()))]
_ESCAPES_BYTES = re.compile(_NESTED.encode() + rb"|(?:%[0-9A-Fa-f]{2}){1,4096}|(?:\\u[0-9A-Fa-f]{4}){1,4096}")
_BASE64_BYTES = re.compile(_BASE64.pattern.encode())
_WRAPPED_BYTES = re.compile(
    rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)+={0,2}"
)
_STANDARD = bytes.maketrans(b"-_", b"+/")

_FIELDS = {
    "n_assign": pa.int64(),
    "n_access": pa.int64(),
    "n_hex": pa.int64(),
    "base_sha256": pa.string(),
    "spans": pa.string(),
}

#: Where the characters of a layer stand in the document: from each of the starts
#: on, at the place given, either one by one or all of them within that place.
Places = tuple[list[int], list[tuple[int, int, bool]]]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret that is written out in the text."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _place(places: Places, start: int, end: int) -> tuple[int, int]:
    """The part of the document that characters ``start`` to ``end`` of a layer come from."""

    def at(index: int) -> tuple[int, int]:
        starts, sources = places
        k = bisect_right(starts, index) - 1
        first, last, whole = sources[k]
        return (first, last) if whole else (first + index - starts[k], first + index - starts[k] + 1)

    return at(start)[0], at(end - 1)[1]


def _unescape(escape: str) -> str:
    if escape.count(escape[0]) == 1 and len(escape) > (3 if escape[0] == "%" else 6):  # nested
        return escape[0]
    if escape[0] == "%":
        return bytes.fromhex(escape.replace("%", "")).decode("utf-8", "replace")
    return bytes.fromhex(escape.replace("\\u", "")).decode("utf-16-be", "replace")


def _escapes(text: str, places: Places) -> tuple[str, Places] | None:
    """The whole layer with its escapes replaced, if it has any."""
    parts, starts, sources, at, size = [], [], [], 0, 0

    def add(part: str, first: int, last: int, whole: bool) -> None:
        nonlocal size
        if not part:
            return
        cuts = [0] if whole else [0, *[s - first for s in places[0][bisect_right(places[0], first) : bisect_right(places[0], last - 1)]]]
        for cut in cuts:
            source = _place(places, first, last) if whole else places[1][bisect_right(places[0], first + cut) - 1]
            starts.append(size + cut)
            sources.append((*source, True) if whole else source if source[2] else (*_place(places, first + cut, last), False))
        parts.append(part)
        size += len(part)

    for m in _ESCAPES.finditer(text):
        add(text[at : m.start()], at, m.start(), False)
        add(_unescape(m[0]), m.start(), m.end(), True)
        at = m.end()
    if not at:
        return None
    add(text[at:], at, len(text), False)
    return "".join(parts), (starts, sources)


def _runs(text: str) -> Iterator[tuple[int, int]]:
    """Where base64 stands in a text; lines it is wrapped into are one run.

    All lines of a run but the last have the width of the first.  A word of prose
    that follows on the next line is not taken for the last one.
    """
    at = 0
    while m := _BASE64.search(text, at):
        start, at = m.span()
        width = size = at - start
        while text[at - 1] != "=" and (line := _NEXT_LINE.match(text, at)):
            length = len(line[1])
            size += length
            ends = line[2] is not None
            if length > width or length == width and not ends and size % 4:
                break
            if length < width and _WORD.fullmatch(line[1]) and (length > 4 or size % 4 or not ends):
                break
            at = line.end(1)
            if length < width or not ends:
                break
        yield start, at


def _decoded(run: bytes | memoryview) -> Iterator[bytes]:
    """The data in a base64 run; an odd last character is left out."""
    rest = b""
    for at in range(0, len(run), PIECE):
        part = rest + bytes(run[at : at + PIECE]).translate(_STANDARD, b"\x20\t\r\n=")
        whole = len(part) & ~3
        yield binascii.a2b_base64(part[:whole])
        rest = part[whole:]
    if len(rest) > 1:
        yield binascii.a2b_base64(rest + b"=" * (4 - len(rest)))


def _unpacker(data: bytes):
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        return zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\x00" else None


def _unpacked(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Data with all its compressed streams unpacked; what isn't compressed, or is damaged, stays as it is."""
    unpack, data = None, b""
    for piece in pieces:
        data += piece
        while data:
            if unpack is None:
                while len(data) < 6 and (piece := next(pieces, b"")):
                    data += piece
                unpack = _unpacker(data)
                if unpack is None:
                    yield data
                    yield from pieces
                    return
            given, more = data, True
            try:
                while more:
                    out = unpack.decompress(data, PIECE)
                    yield out
                    data = b"" if unpack.eof else getattr(unpack, "unconsumed_tail", b"")
                    more = not unpack.eof and (data or len(out) == PIECE or not getattr(unpack, "needs_input", True))
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                yield given
                yield from pieces
                return
            if unpack.eof:
                # Streams may be padded with zeros.
                data, unpack = unpack.unused_data.lstrip(b"\0"), None


def _stored(pieces: Iterator[bytes]) -> bytes | mmap.mmap:
    """The pieces as one buffer, which is backed by a file if it is large."""
    parts, size = [], 0
    for piece in pieces:
        parts.append(piece)
        size += len(piece)
        if size > IN_MEMORY:
            with tempfile.TemporaryFile() as file:
                file.writelines(parts)
                parts.clear()
                file.writelines(pieces)
                file.flush()
                return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return b"".join(parts)


def _unescaped(layer: bytes | mmap.mmap) -> Iterator[bytes]:
    at = 0
    for m in _ESCAPES_BYTES.finditer(layer):
        yield from (layer[i : min(i + PIECE, m.start())] for i in range(at, m.start(), PIECE))
        escape = m[0].decode()
        plain = set(escape[::3]) == {"%"}  # bytes, which need not be UTF-8 here
        yield bytes.fromhex(escape.replace("%", "")) if plain else _unescape(escape).encode()
        at = m.end()
    yield from (layer[i : i + PIECE] for i in range(at, len(layer), PIECE))


def _inner(layer: bytes | mmap.mmap) -> Iterator[bytes | mmap.mmap]:
    """The layers that are encoded in this one, each made when it is asked for."""
    if _ESCAPES_BYTES.search(layer):
        yield _stored(_unescaped(layer))
    for pattern in (_BASE64_BYTES, _WRAPPED_BYTES):
        for m in pattern.finditer(layer):
            yield _stored(_unpacked(_decoded(memoryview(layer)[m.start() : m.end()])))


def _kinds_inside(run: str) -> set[int]:
    """The kinds of secrets in a base64 run, at any depth."""
    kinds, seen = set(), set()
    # Only the layers around the current one are held.
    open_layers = [iter([_stored(_unpacked(_decoded(run.encode())))])]
    while open_layers:
        layer = next(open_layers[-1], None)
        if layer is None:
            open_layers.pop()
            continue
        mark = hashlib.blake2b(layer, digest_size=16).digest()
        if mark in seen:
            continue
        seen.add(mark)
        if any(m.end(2) - m.start(2) >= 6 for m in _ASSIGN_BYTES.finditer(layer)):
            kinds.add(0)
        kinds.update(kind for kind, pattern in _OTHER_BYTES if pattern.search(layer))
        if len(kinds) == len(KINDS):
            break
        open_layers.append(_inner(layer))
    return kinds


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets written out in the text; and those together with the encoded ones."""
    base = find_secrets(text)
    found, layer, places = set(base), text, ([0], [(0, len(text), False)])
    while True:
        for start, end in _runs(layer):
            first, last = _place(places, start, end)
            found.update((first, kind, last) for kind in _kinds_inside(layer[start:end]))
        # Each round takes away a level of escapes, so the text gets shorter.
        plain = _escapes(layer, places) if "%" in layer or "\\u" in layer else None
        if not plain:
            return base, sorted(found)
        layer, places = plain
        for start, kind, end in find_secrets(layer):
            first, last = _place(places, start, end)
            found.add((first, kind, last))


def _named(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(text: Column) -> Column:
    """A struct that tells where the text holds secrets, as code points with the end exclusive.

    ``n_assign``, ``n_access`` and ``n_hex`` count secrets that are written out;
    ``base_sha256`` is the digest of their spans.  ``spans`` also has those found
    in decoded layers, each as kind:start:end.  A null text is empty.
    """

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            base, found = scan(value.as_py() or "")
            counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(_named(base).encode()).hexdigest(), _named(found)))
        columns = zip(*rows) if rows else [[]] * len(_FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _FIELDS.values())], list(_FIELDS))

    return F.arrow_udf(run, from_arrow_type(pa.struct(list(_FIELDS.items()))))(text)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the fields of ``secret_spans``.  Other columns are ignored."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col)).alias("s")).select("doc_id", "s.*")
