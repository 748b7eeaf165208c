"""Finding and masking credentials in text.

Three patterns find assigned passwords and keys, cloud access keys and long
hexadecimal strings.  Other strings that follow a sensitive word are judged by novelty: a
zstandard compressor is primed with common identifiers and the text around the string, and
the string is reported when it still costs nearly as many bytes as it has characters.  Strings
that follow a reported one are judged too, as keys and tokens often come in several parts.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
PATTERNS = (("access", re.compile(r"AKIA[A-Z0-9]{16,}")), ("hex", re.compile(r"[0-9a-f]{24,}")))
KINDS = ("assign", "access", "hex", "novel")
ASSIGNED_LENGTH = 6

SENSITIVE = re.compile(r"auth|bearer|credential|key|passphrase|passw|private|pwd|secret|signature|token", re.IGNORECASE | re.ASCII)
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
LAST_LINE = re.compile(r"(?:\s|\\[nr])++([A-Za-z0-9+/=]++)(?=(?:\s|\\[nr])*+-----END)")  # of a key in PEM form, of any length
REACH = 40  # characters between a sensitive word or reported string and the start of a candidate, without other candidates
PIECE = 63  # characters judged at once; zstandard packs the letters of longer strings into fewer bits
SURROUNDINGS = 200  # characters on either side that prime the compressor
NOVELTY = 0.9  # marginal bytes for each character

# Words that names in code are often made of.
IDENTIFIERS = b"""access account address application authorization bucket callback certificate client code config
connection container content context controller credential customer database default description device document
element endpoint environment event example exception expire factory field filename format function handler header
identifier implementation index instance integer interface language length library listener location manager message
method module network number object operation option package parameter password path permission placeholder private
process production profile project property protocol provider public query reference registry release repository
request resource response result schema secret security sequence server service session setting signature source
status storage string subscription system table template timestamp token transaction undefined update user username
value variable version window workspace your_api_key_here ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz
0123456789 00000000 11111111 12345678 xxxxxxxx XXXXXXXX"""

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def marginal_bytes(candidate: str, around: str) -> int:
    """Compressed bytes that ``candidate`` adds when its surroundings and the identifiers are known."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)
    return len(packer.compress(candidate.encode())) - len(packer.compress(b""))


def is_novel(text: str, start: int, end: int) -> bool:
    """Whether the string has digits and letters, and any piece of it is new next to what surrounds the piece."""
    own = text[start:end]
    if not re.search("[0-9]", own) or not re.search("[A-Za-z]", own):
        return False
    pieces = -(-len(own) // PIECE)
    cuts = [start + len(own) * i // pieces for i in range(pieces + 1)]
    return any(
        marginal_bytes(text[a:b], text[max(0, a - SURROUNDINGS) : a] + text[b : b + SURROUNDINGS]) >= NOVELTY * (b - a)
        for a, b in zip(cuts, cuts[1:])
    )


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by start and then in the order of ``KINDS``."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(kind, *m.span()) for kind, pattern in PATTERNS for m in pattern.finditer(text)]
    known = sorted((a, b) for _, a, b in found)
    passed = covered = 0  # known spans that start before the candidate's end, and the last end among them
    reached = limit = 0
    novel = []
    for word in SENSITIVE.finditer(text):
        reached, limit = max(reached, word.end()), max(limit, word.end() + REACH)
        while m := CANDIDATE.search(text, reached, limit + SHORTEST):
            start, end = CANDIDATE.match(text, m.start()).span()
            reached = end
            while passed < len(known) and known[passed][0] < end:
                covered = max(covered, known[passed][1])
                passed += 1
            if covered <= start:
                if not is_novel(text, start, end):
                    limit += end - start
                    continue
                novel.append(("novel", start, end))
            if last := LAST_LINE.match(text, end):
                novel.append(("novel", *last.span(1)))
                reached = last.end()
            limit = reached + REACH
    return sorted(found + novel, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.arrow_udf(SPANS)
def _spans(text: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    rows = ([dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "")] for t in text)
    return pa.array(rows, pa.list_(kind))


@F.arrow_udf(StringType())
def _masked(text: pa.Array) -> pa.Array:
    return pa.array([None if t is None else mask_secrets(t) for t in map(pa.StringScalar.as_py, text)], pa.string())


def mask_secrets(text: str, mask: str = "<secret>") -> str:
    """``text`` with each found span replaced; spans that overlap are replaced together."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``: an array of kind, start and end.
    Null and empty texts have no spans; repeated rows are scanned alike."""
    return docs.select("doc_id", _spans("text").alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text`` and ``n_chars`` counted anew; null texts stay null."""
    return docs.withColumn("text", _masked("text")).withColumn("n_chars", F.length("text").cast("long"))
