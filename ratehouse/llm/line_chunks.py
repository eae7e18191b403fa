"""Passage deduplication by line-based content-defined chunking, using only DataFrame functions.

Chunk boundaries come from a rolling hash over the last few line hashes. It depends only on those lines, so a passage
is split the same way at any position in any document. A chunk is a duplicate if it occurs earlier in the corpus.
Consecutive duplicates are evaluated together so that removing a passage leaves no fragments.

The start or end of a passage often shares a chunk with lines unique to the document. Overlapping chunks are therefore
compared too, extending forwards and backwards from each line until they reach the paragraph word count. Together they
fully cover any duplicate passage of that length, regardless of the surrounding text.

Chunks are never used as a join key. They are only grouped, with partial aggregation, and each group selects the one
occurrence to keep. This avoids skew: a passage shared by a third of the corpus costs only one row per task.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import with_columns_once
from ratehouse.llm.corpus import row_key, text_or_empty

_CHUNK_KEY_COLUMNS = ("doc_id", "text_hash", "chunk")
_OUTPUT_COLUMNS = (
    "doc_id",
    "text",
    "n_lines",
    "n_chunks",
    "n_removed_lines",
    "removed_chunks",
)


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for chunk boundaries and duplicate removal.

    A chunk ends where the rolling hash over ``window`` lines is a multiple of ``mean_lines``. A line with more than
    ``paragraph_words`` words is treated as an unwrapped paragraph and forms its own chunk. To preserve common phrases,
    a run of duplicate chunks is removed only if it exceeds that word count or has a chunk with at least ``min_lines``
    non-blank lines. A line of at most ``heading_words`` words at the start of the run is kept as a heading, unless it
    would be the only remaining text.
    """

    window: int = 2
    mean_lines: int = 3
    min_lines: int = 2
    paragraph_words: int = 50
    heading_words: int = 10


def _digest(content: Column) -> Column:
    return F.xxhash64(content)


def _rolling_hash(hashes: Column, line: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash (Buzhash) of the ``window`` line hashes ending at ``line``."""

    def rotate_hash(lag: int) -> Column:
        value = F.coalesce(F.get(hashes, line - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(
            F.shiftrightunsigned(value, (64 - lag) % 64)
        )

    return reduce(
        lambda left, right: left.bitwiseXOR(right), map(rotate_hash, range(window))
    )


def _get_chunk_lines(number: Column, lines: str = "lines") -> Column:
    chunk = F.get("chunks", number)
    return F.slice(lines, chunk["first_line"] + 1, chunk["n_lines"])


def _array_indices(array_col: str) -> Column:
    return F.sequence(F.lit(0), F.size(array_col) - 1)


def _chunk_indices_except(*exclude_cols: str) -> Column:
    """Return the chunk indices that appear in none of the given array columns, in order."""
    return reduce(
        lambda acc, name: F.array_except(acc, F.coalesce(name, F.array())),
        exclude_cols,
        _array_indices("chunks"),
    )


def _count_words_per_line(settings: ChunkingSettings) -> Column:
    """Count the words in each line of the text, capped at ``paragraph_words + 1``."""
    paragraph_pattern = rf"^\s*+(?:\S++\s++){{{settings.paragraph_words}}}\S"

    def count_words(line: Column) -> Column:
        n_words = F.regexp_count(line, F.lit(r"\S+"))
        return F.when(
            line.rlike(paragraph_pattern), settings.paragraph_words + 1
        ).otherwise(n_words)

    return F.transform(F.split(text_or_empty(), "\n"), count_words)


def _encode_span(first_line: Column, last_line: Column) -> Column:
    """Pack a line range into one long, since Spark's set functions take quadratic time on arrays of structs."""
    return F.shiftleft(first_line.cast("long"), 32) + (last_line - first_line + 1)


def _decode_span(span: Column) -> Column:
    first_line = F.shiftright(span, 32)
    n_lines = span.bitwiseAND(0xFFFFFFFF)
    return F.struct(
        first_line.cast("int").alias("first_line"), n_lines.cast("int").alias("n_lines")
    )


def _spans_from_end_lines(last_lines: str) -> Column:
    """Build the contiguous spans that end at the given line indices."""
    return F.transform(
        last_lines,
        lambda last, i: _encode_span(
            F.coalesce(F.get(last_lines, i - 1) + 1, F.lit(0)), last
        ),
    )


def _with_chunks(rows: DataFrame, settings: ChunkingSettings) -> DataFrame:
    """Add ``lines`` and the ``chunks`` to compare: those ending at ``last_lines``, plus the overlapping chunks."""
    paragraph_words = settings.paragraph_words

    def is_chunk_end(line: Column) -> Column:
        at_boundary = (
            F.pmod(
                _rolling_hash(F.col("hashes"), line, settings.window),
                F.lit(settings.mean_lines),
            )
            == 0
        )
        at_paragraph = (
            F.greatest(F.get("line_words", line), F.get("line_words", line + 1))
            > paragraph_words
        )
        return (line == F.size("lines") - 1) | at_paragraph | at_boundary

    def line_of(word_index: Column) -> Column:
        return F.get("word_lines", word_index)

    rows = with_columns_once(rows, lines=F.split(text_or_empty(), "\n"))
    rows = with_columns_once(
        rows,
        hashes=F.transform("lines", lambda line: F.xxhash64(line)),
        word_lines=F.flatten(
            F.transform(
                "line_words", lambda n_words, line: F.array_repeat(line, n_words)
            )
        ),
    )
    breaks = F.filter(
        F.sequence(F.lit(0), F.size("word_lines")),
        lambda i: ~line_of(i).eqNullSafe(line_of(i - 1)),
    )
    rows = with_columns_once(
        rows, last_lines=F.filter(_array_indices("lines"), is_chunk_end), breaks=breaks
    )
    forward_spans = F.transform(
        "breaks", lambda i: _encode_span(line_of(i), line_of(i + paragraph_words))
    )
    backward_spans = F.transform(
        "breaks",
        lambda i: _encode_span(line_of(i - 1 - paragraph_words), line_of(i - 1)),
    )
    spans = F.array_union(
        _spans_from_end_lines("last_lines"),
        F.array_compact(F.concat(forward_spans, backward_spans)),
    )
    return with_columns_once(rows, chunks=F.transform(spans, _decode_span)).drop(
        "hashes", "word_lines", "breaks"
    )


def _resolve_overlaps(rows: DataFrame, repeated: Column) -> DataFrame:
    """Re-split ``chunks`` at ``last_lines`` and at duplicate text boundaries, listing duplicates in ``repeated``."""

    def get_line_indices(number: Column) -> Column:
        chunk = F.get("chunks", number)
        return F.sequence(
            chunk["first_line"], chunk["first_line"] + chunk["n_lines"] - 1
        )

    def flag_lines(lines: Column, is_repeated: bool) -> Column:
        return F.transform(
            lines,
            lambda line: F.struct(
                line.alias("line"), F.lit(is_repeated).alias("is_repeated")
            ),
        )

    rows = with_columns_once(
        rows,
        old_lines=F.array_distinct(F.flatten(F.transform(repeated, get_line_indices))),
    )
    flags = F.concat(
        flag_lines(F.col("old_lines"), True),
        flag_lines(F.array_except(_array_indices("lines"), "old_lines"), False),
    )
    rows = with_columns_once(rows, is_repeated=F.sort_array(flags)["is_repeated"])
    boundaries = F.filter(
        _array_indices("lines"),
        lambda line: F.get("is_repeated", line) != F.get("is_repeated", line + 1),
    )
    rows = with_columns_once(
        rows.drop("chunks"), cuts=F.sort_array(F.array_union("last_lines", boundaries))
    )
    return with_columns_once(
        rows,
        chunks=F.transform(_spans_from_end_lines("cuts"), _decode_span),
        repeated=F.filter(
            _array_indices("cuts"),
            lambda number: F.get("is_repeated", F.get("cuts", number)),
        ),
    )


def _split_consecutive_runs(array_col: str) -> Column:
    """Split an ascending array column into runs of consecutive integers."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            array_col,
            lambda number, i: ~F.get(array_col, i + step).eqNullSafe(number + step),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.sequence(first, last),
    )


def _select_chunks_to_remove(run: Column, settings: ChunkingSettings) -> Column:
    """Return the chunk indices to remove from a run of consecutive duplicates."""
    threshold = settings.paragraph_words + 1

    def get_weight(number: Column) -> Column:
        non_blank_lines = F.filter(
            _get_chunk_lines(number), lambda line: F.btrim(line, F.lit(" \t\r")) != ""
        )
        n_words = F.aggregate(
            _get_chunk_lines(number, "line_words"), F.lit(0), lambda acc, n: acc + n
        )
        return F.when(
            F.size(non_blank_lines) >= settings.min_lines, threshold
        ).otherwise(n_words)

    is_passage = (
        F.aggregate(run, F.lit(0), lambda acc, number: acc + get_weight(number))
        >= threshold
    )
    has_heading = (F.size(run) < F.size("chunks")) & (
        get_weight(run[0]) < min(settings.heading_words + 1, threshold)
    )
    return F.slice(
        run, 1 + has_heading.cast("int"), F.when(is_passage, F.size(run)).otherwise(0)
    )


def _explode_chunks(rows: DataFrame, chunk_indices: Column) -> DataFrame:
    """Return one row per selected chunk, with its key columns and ``content``."""

    def build_occurrence(number: Column) -> Column:
        return F.struct(
            number.alias("chunk"),
            F.array_join(_get_chunk_lines(number), "\n").alias("content"),
        )

    return rows.select(
        "document.*", F.inline(F.transform(chunk_indices, build_occurrence))
    )


def _collect_chunks_by_document(chunk_keys: DataFrame, name: str) -> DataFrame:
    return chunk_keys.groupBy(F.struct("doc_id", "text_hash").alias("document")).agg(
        F.collect_list("chunk").alias(name)
    )


def _unique_by_digest(occurrences: DataFrame) -> DataFrame:
    """Find chunks whose digest occurs once. This rules out most chunks without shuffling their content."""
    groups = occurrences.groupBy(_digest(F.col("content")))
    digest_counts = groups.agg(
        F.count("*").alias("n"),
        *[F.first(name).alias(name) for name in _CHUNK_KEY_COLUMNS],
    )
    return _collect_chunks_by_document(digest_counts.filter("n = 1"), "unique")


def _first_by_content(occurrences: DataFrame) -> DataFrame:
    """Find each chunk's first occurrence. Grouping compares bytes, so hash collisions cannot cause removals."""
    first_occurrences = occurrences.groupBy("content").agg(
        F.min(F.struct(*_CHUNK_KEY_COLUMNS)).alias("place")
    )
    return _collect_chunks_by_document(first_occurrences.select("place.*"), "firsts")


def remove_duplicate_chunks(
    docs: DataFrame, settings: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Remove exact duplicates of earlier chunks, ordering by ``doc_id`` (nulls first) and then by line.

    Detects every duplicate run of whole lines with more than ``paragraph_words`` words. ``ChunkingSettings`` defines
    which chunks are too short to remove. The first occurrence of a line is always kept.

    Returns every row with its cleaned ``text``, its original ``n_lines`` and ``n_chunks``, ``n_removed_lines``,
    ``removed_chunks`` (zero-based first line and line count), and its other columns. Lines are split on ``\\n``. A null
    text stays null and counts as one empty line; a text with all lines removed becomes empty. Rows with the same id and
    text are treated as one document and get the same result.
    """
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.drop(*_OUTPUT_COLUMNS).columns
    ]
    rows = docs.select(
        row_key().alias("document"), "text", F.struct(*passthrough_cols).alias("others")
    )
    rows = with_columns_once(rows, line_words=_count_words_per_line(settings))
    unique_chunks = _unique_by_digest(
        _explode_chunks(_with_chunks(rows, settings), _array_indices("chunks"))
    )

    # Two passes read this join. Wrapping in an array prevents column pruning, so they reuse one shuffle of the texts.
    wrapped_rows = rows.select(
        "document", F.array(F.struct("text", "line_words", "others")).alias("row")
    )
    rows = wrapped_rows.join(unique_chunks, "document", "left").select(
        "document", "unique", F.inline("row")
    )
    first_occurrences = _first_by_content(
        _explode_chunks(_with_chunks(rows, settings), _chunk_indices_except("unique"))
    )

    rows = _with_chunks(rows.join(first_occurrences, "document", "left"), settings)
    rows = _resolve_overlaps(rows, repeated=_chunk_indices_except("unique", "firsts"))
    rows = with_columns_once(
        rows,
        removed=F.flatten(
            F.transform(
                _split_consecutive_runs("repeated"),
                lambda run: _select_chunks_to_remove(run, settings),
            )
        ),
    )
    retained_lines = F.flatten(
        F.transform(
            _chunk_indices_except("removed"), lambda number: _get_chunk_lines(number)
        )
    )
    removed_chunks = F.transform("removed", lambda number: F.get("chunks", number))
    return rows.select(
        "document.doc_id",
        F.when(F.size("removed") == 0, F.col("text"))
        .otherwise(F.array_join(retained_lines, "\n"))
        .alias("text"),
        F.size("lines").alias("n_lines"),
        F.size("chunks").alias("n_chunks"),
        F.aggregate(
            removed_chunks, F.lit(0), lambda acc, chunk: acc + chunk["n_lines"]
        ).alias("n_removed_lines"),
        removed_chunks.alias("removed_chunks"),
        "others.*",
    )
