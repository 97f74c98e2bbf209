"""Language identification by compression.

For each language a sample of its texts is the dictionary that zstandard
starts from.  A text is compressed with every dictionary, and the language
whose dictionary makes it smallest is the answer.  Long texts are
compressed in pieces, each from the dictionary anew, so that the dictionary
matters as much at their end as at their start.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import bounded_sample

UNKNOWN = "und"
SAMPLE_TEXTS = 200  # texts that a language's dictionary is made from
DICTIONARY_BYTES = 1 << 17
ALL_BYTES = 1 << 24  # of all dictionaries together
PIECE_BYTES = 2_048
MARGIN = 0.01  # share of the size by which the runner-up must be larger
SPREAD = 4.0  # bytes of difference that change the odds by a factor of e

# Combining marks of the scripts in wide use.
_MARKS = "".join(re.escape(chr(c)) for c in range(0x300, 0x10000) if unicodedata.category(chr(c)).startswith("M"))
_MARK = re.compile(f"[{_MARKS}]")  # such as a vowel sign
_OTHER = re.compile(r"[\W\d_]+")
_OTHER_THAN_MARKS = re.compile(rf"(?:[^\w{_MARKS}]|[\d_])+")


def dictionaries(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """Language to dictionary, from the rows of ``docs`` with a ``lang`` and
    ``text``.  About ``texts`` texts of each language, chosen by hash, give
    equal parts; their number and the dictionaries' total size are bounded.
    """
    known = docs.select("doc_id", "lang", "text").where("lang is not null and length(trim(text)) > 0")
    part = DICTIONARY_BYTES // texts
    start = F.floor(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) * F.greatest(F.lit(1), F.length("text") - part))
    chosen = bounded_sample(known.select("doc_id", "lang"), texts, ["lang"], ["doc_id"]).distinct()
    parts = known.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select(
        "lang", F.substring("text", (start + 1).cast("int"), F.lit(part)).alias("part")
    ).orderBy("lang", "part").collect()
    found: dict[str, list[bytes]] = {}
    for row in parts:
        found.setdefault(row["lang"], []).append(_plain(row["part"]).encode())
    size = min(DICTIONARY_BYTES, ALL_BYTES // max(1, len(found)))
    # Cut by bytes, since letters of some scripts take two or three of them.
    return {lang: b" ".join(p[: size // len(parts) - 1] for p in parts) for lang, parts in found.items()}


@lru_cache(2)
def _compressors(contents: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in contents:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=3)
        made.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False))
    return made


def _plain(text: str) -> str:
    """Lower-case letters and their marks, with single blanks for all else."""
    other = _OTHER if text.isascii() or not _MARK.search(text) else _OTHER_THAN_MARKS  # the slower one
    return other.sub(" ", text.lower())


def _sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    data = _plain(text).encode()
    pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], float)


def identify(docs: DataFrame, known: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred`` (one of ``known``), ``score`` (0 to 1: how
    far it is ahead of the others) and ``sure`` (false where the runner-up's
    size is within ``margin``, which rejects the answer).

    Null texts and texts without a letter get ``und``, score 0 and are not
    sure; so does every text if no language is known.  Input columns with
    these names are replaced.
    """
    langs = sorted(known)
    contents = docs.sparkSession.sparkContext.broadcast(tuple(known[lang] for lang in langs))

    @F.arrow_udf("lang_pred string, score double, sure boolean")
    def classify(texts: pa.Array) -> pa.Array:
        compressors = _compressors(contents.value)
        named, scores, sure = [], [], []
        for value in texts:
            text = value.as_py()
            if not langs or text is None or not any(map(str.isalpha, text)):
                named.append(UNKNOWN), scores.append(0.0), sure.append(False)
                continue
            sizes = _sizes(text, compressors)
            best = int(sizes.argmin())
            ahead = np.delete(sizes, best) - sizes[best]
            named.append(langs[best])
            scores.append(float(1 / (1 + np.exp(-np.minimum(ahead / SPREAD, 700)).sum())))
            sure.append(bool((ahead > margin * sizes[best]).all()))
        return pa.StructArray.from_arrays(
            [pa.array(named, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
            ["lang_pred", "score", "sure"],
        )

    fields = ("lang_pred", "score", "sure")
    return docs.withColumn("__l", classify(F.col("text").cast("string"))).withColumns({f: F.col(f"__l.{f}") for f in fields}).drop("__l")
