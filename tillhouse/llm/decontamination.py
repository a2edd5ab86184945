"""Detection of benchmark contamination in training documents, using an Aho-Corasick automaton.

Text is tokenized into words: runs of ASCII letters, digits and any non-ASCII characters, with A-Z
lowercased. The automaton holds every word n-gram of every benchmark text and is broadcast to the
executors, so documents are scanned without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import as_bytes, chunk_slices
from tillhouse.llm.frames import limit_arrow_batch_size, read_table, with_struct_fields
from tillhouse.runtime.scratch import materialize

_SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 10,
    max_states: int = 8_000_000,
) -> DataFrame:
    """Annotate the spans where documents match ``window`` consecutive words of a benchmark item.

    ``items`` has an ``item_id`` and ``text_columns``, such as a question and an answer, which are
    matched independently. A non-empty text shorter than ``window`` words is a single n-gram. Each
    row of ``docs`` gains ``n_words``, ``n_hit`` (words covered by any match), ``contaminated``, the
    sorted ``item_ids`` as strings, and the matched ``spans``, whose ``start`` and ``end`` are slice
    offsets into the original text. These replace columns of the same names; others pass through.

    The broadcast automaton is limited to roughly ``max_states`` states of about 50 bytes each.
    Larger benchmarks are split across multiple automata, each requiring its own scan. This doesn't
    affect the result.

    Null texts have no words, a null ``item_id`` is reported as an empty string, and duplicate items
    count once. Duplicate documents get the same annotations. If there are no items, no document is
    contaminated.
    """
    sc = docs.sparkSession.sparkContext
    passages = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")),
        F.explode(
            F.array_compact(
                F.array(*[F.col(name).cast("string") for name in text_columns])
            )
        ),
    )
    annotated = limit_arrow_batch_size(docs).withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "spans": F.array().cast(_SPANS_TYPE),
        }
    )
    for scan_index, automaton in enumerate(
        _build_automata(passages.toLocalIterator(), window, max_states)
    ):
        scan_input = materialize(annotated) if scan_index else annotated
        annotated = with_struct_fields(
            scan_input, _accumulate_findings(sc.broadcast(automaton))
        )
    return annotated.withColumn("contaminated", F.col("n_hit") > 0)


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving other rows unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return (
        find_contamination(wrapped, items, **options)
        .where("NOT contaminated")
        .select("row.*")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark text, and summarize the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Each byte maps to one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automata(
    passages: Iterable[tuple[str, str]], window: int, max_states: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata that map each n-gram to its word count and the ids of items containing it."""
    automaton, n_states = ahocorasick.Automaton(), 0
    for item_id, text in passages:
        words = _tokenize(text.encode())
        ngram_size = min(window, len(words))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            if n_states >= max_states:
                automaton.make_automaton()
                yield automaton
                automaton, n_states = ahocorasick.Automaton(), 0
            pattern = _join_padded(words[start : start + ngram_size])
            if pattern not in automaton:
                automaton.add_word(pattern, (ngram_size, set()))
                n_states += len(pattern)
            automaton.get(pattern)[1].add(item_id)
            n_states += 1
    automaton.make_automaton()
    yield automaton


def _accumulate_findings(automaton: Broadcast) -> Column:
    """Return a struct column that merges this automaton's matches into each row's findings."""
    findings_schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(findings_schema)

    @F.arrow_udf(findings_schema)
    def scan(texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> pa.Array:
        encoded_texts = (
            text
            for chunk_slice in chunk_slices(texts)
            for text in as_bytes(texts[chunk_slice])
        )
        rows = zip(encoded_texts, item_ids.to_pylist(), spans.to_pylist())
        return pa.array([_scan_text(automaton.value, *row) for row in rows], arrow_type)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again in a filter on its result.
    return scan.asNondeterministic()(F.col("text").cast("string"), "item_ids", "spans")


def _scan_text(
    automaton: ahocorasick.Automaton,
    text: bytes,
    item_ids: list[str],
    spans: list[dict],
) -> tuple:
    words = _tokenize(text)
    normalized_text = _join_padded(words)
    matches = list(automaton.iter(normalized_text)) if len(automaton) else []
    if matches:
        hit_mask = np.zeros(len(words), bool)
        for span in spans:
            hit_mask[span["first_word"] : span["first_word"] + span["n_words"]] = True
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text.encode("latin-1"), np.uint8) == ord(" ")
        )
        for match_end, (ngram_size, _) in matches:
            stop = space_offsets.searchsorted(match_end)
            hit_mask[stop - ngram_size : stop] = True
        item_ids = sorted(
            set(item_ids).union(*(matched_ids for _, (_, matched_ids) in matches))
        )
        spans = _extract_spans(hit_mask, text.decode(errors="replace"))
    return len(words), sum(span["n_words"] for span in spans), item_ids, spans


def _extract_spans(hit_mask: np.ndarray, text: str) -> list[dict]:
    """Return a span for each run of matched words, with character offsets in the original text."""
    starts, ends = zip(*[word.span() for word in _WORD_PATTERN.finditer(text)])
    boundaries = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [
        dict(
            first_word=first,
            n_words=stop - first,
            start=starts[first],
            end=ends[stop - 1],
        )
        for first, stop in boundaries.tolist()
    ]
