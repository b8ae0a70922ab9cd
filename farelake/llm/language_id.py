"""Identify a text's language by finding the per-language Zstandard dictionary that compresses it best."""

import string
from collections.abc import Iterable, Iterator, Mapping

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    xxhash64,
)

from farelake.llm.texts import Texts, with_text_metrics

UNDETERMINED = "und"

_PASSAGE_CHARS = 1024
# Oversample by this factor to make up for duplicates and texts without letters.
_OVERSAMPLING_FACTOR = 4
# Languages that still have too few passages are resampled, with the sample size multiplied by this factor.
_SAMPLE_GROWTH_FACTOR = 16
# Long texts compress against themselves rather than the dictionary. Short frames keep margins comparable at any length.
_FRAME_BYTES = 2048
# Very short texts would be stored uncompressed with any dictionary. Padding lets dictionary matches affect the size.
_PADDING = bytes(32)
_LEVEL = 5
_MIN_MATCH = 4

_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()


def learn_dictionaries(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    docs_per_language: int = 256,
    dictionary_bytes: int = 2**17,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language, using one passage from each of `docs_per_language` documents.

    Documents and passages are sampled by text hash, so results are deterministic. Rows are counted per language first,
    so the scan keeps only a small multiple of `docs_per_language`, however common the language. A language with too few
    passages, because most of its rows are duplicates or empty, is resampled at a higher rate. Rows with a null language
    or no letters in their passage are ignored. Raises `ValueError` if there are more than `max_languages` languages.
    """
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), col(text).alias("text")
    ).dropna(subset="lang")
    counts = dict(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(f"The column {lang} has more than {max_languages} languages")

    passages: dict[str, list[bytes]] = {}
    sample_size = _OVERSAMPLING_FACTOR * docs_per_language
    while counts:
        passages |= _sample_passages(labelled, counts, sample_size)
        counts = {
            language: n_docs
            for language, n_docs in counts.items()
            if n_docs > sample_size
            and len(passages.get(language, ())) < docs_per_language
        }
        sample_size *= _SAMPLE_GROWTH_FACTOR
    return {
        language: b" ".join(parts[:docs_per_language])[:dictionary_bytes]
        for language, parts in passages.items()
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `margin` and `rejected` columns computed from the full text, without a shuffle.

    The text is compressed with each dictionary, and `lang_pred` is the language with the smallest output. `margin` is
    the fraction of bytes (0 to 1) saved over the runner-up, or over using no dictionary if there is only one language.
    A text is `rejected` if its margin is below `min_margin`, which is typical of junk or an unseen language.

    Ties go to the language that sorts first, with margin 0. Texts that are null or have no letters are labelled `und`
    and rejected, as are all texts if there are no dictionaries. All rows, including duplicates, and other columns are
    preserved; existing columns with the output names are overwritten. Empty input returns an empty result.
    """
    languages = sorted(dictionaries)
    dict_contents = [dictionaries[language] for language in languages] + [b""] * (
        len(languages) == 1
    )

    def classify(
        content: str, compressors: list[zstandard.ZstdCompressor]
    ) -> tuple[str, float, bool]:
        if not languages or not _has_letter(content):
            return UNDETERMINED, 0.0, True
        normalised = _normalise(content) + _PADDING
        frames = [
            normalised[start : start + _FRAME_BYTES]
            for start in range(0, len(normalised), _FRAME_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, frames)))
            for compressor in compressors
        ]
        best = min(range(len(languages)), key=sizes.__getitem__)
        margin = max(0.0, 1 - sizes.pop(best) / min(sizes))
        return languages[best], margin, margin < min_margin

    def classify_batches(batches: Iterable[Texts]) -> Iterator[dict]:
        compressors = [_build_compressor(content) for content in dict_contents]
        for texts in batches:
            predictions = [
                classify(content.decode(errors="replace"), compressors)
                for content in texts
            ]
            yield dict(zip(("lang_pred", "margin", "rejected"), zip(*predictions)))

    return with_text_metrics(
        docs,
        text,
        classify_batches,
        "lang_pred string, margin double, rejected boolean",
    )


def _sample_passages(
    labelled: DataFrame, counts: Mapping[str, int], sample_size: int
) -> dict[str, list[bytes]]:
    """Sample about `sample_size` rows for each language in `counts` and return one passage per distinct text."""
    text_hash = xxhash64("text")
    n_docs = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[col("lang")]
    start_pos = (
        pmod(text_hash, greatest(length("text") - _PASSAGE_CHARS + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    sampled = (
        labelled.filter(pmod(text_hash, n_docs) < sample_size)
        .select(
            "lang",
            text_hash.alias("pick"),
            substring("text", start_pos, _PASSAGE_CHARS).alias("passage"),
        )
        .filter(col("passage").rlike(r"\p{L}"))
        .withColumn("passage", col("passage").cast("binary"))
        .distinct()
    )
    passages: dict[str, list[bytes]] = {}
    for language, _, passage in sorted(sampled.collect()):
        passages.setdefault(language, []).append(
            _normalise(passage.decode(errors="replace"))
        )
    return passages


def _has_letter(content: str) -> bool:
    return any(map(str.isalpha, content))


def _normalise(content: str) -> bytes:
    """Strip case, digits, punctuation and line breaks, which carry little language signal and break up matches."""
    return (
        content.lower()
        .encode()
        .translate(_WHITESPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION)
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, source_size=_FRAME_BYTES, dict_size=len(content), min_match=_MIN_MATCH
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
