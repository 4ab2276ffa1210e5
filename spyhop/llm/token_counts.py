"""Token counts that are updated incrementally after edits, without re-encoding the whole document.

Byte-level BPE never merges across pre-tokens, so a text's count is the sum over any segments that
end on pre-token boundaries. Each document stores a segment tree with the character and token counts
of such segments. An edit re-encodes the segments covering it and one character on either side, then
updates their ancestors. The result exactly matches a full recount of the edited text.
"""

import base64
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path
from typing import Self

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, transform

from spyhop.llm.batches import text_udf
from spyhop.llm.corpus import prevent_inlining, read_table, row_struct
from spyhop.llm.secret_scan import pattern_secrets

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The pattern that byte-level BPE vocabularies use to split text into pre-tokens.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 256
REDACTION = "[REDACTED]"

# Character pairs that always have a pre-token boundary between them, regardless of context.
_SAFE_BOUNDARY_PATTERN = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[,.;:/，。、])")
# tiktoken's built-in splitter overflows the stack on very long runs of whitespace.
_MAX_SPLITTER_CHARS = 100_000
_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)

Leaf = tuple[int, int]


class Vocabulary:
    """A byte-level BPE rank file, read once and broadcast so that executors need no local copy.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the directory set by ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._file = spark.sparkContext.broadcast(rank_file.read_bytes())

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        entries = map(bytes.split, self._file.value.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _of_text(self) -> tiktoken.Encoding:
        return self._encoding(PRE_TOKENIZER_PATTERN)

    @cached_property
    def _of_pre_token(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def count(self, text: str) -> int:
        """Count the tokens in ``text``. Special-token strings are encoded as ordinary text."""
        if len(text) <= _MAX_SPLITTER_CHARS:
            return len(self._of_text.encode_ordinary(text))
        pre_tokens = regex.finditer(PRE_TOKENIZER_PATTERN, text)
        return sum(
            len(self._of_pre_token.encode_ordinary(match[0])) for match in pre_tokens
        )

    def leaves(self, text: str, segment_chars: int) -> list[Leaf]:
        """Return the character and token counts of each segment of ``text``.

        A segment ends at the first safe boundary at or after ``segment_chars`` characters.
        """
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + segment_chars - 1)
            stop = boundary.end() if boundary else len(text)
            leaves.append((stop - start, self.count(text[start:stop])))
            start = stop
        return leaves


@dataclass
class _EditRegion:
    """A range of consecutive leaves, their span in the original text, and the edits within it."""

    first: int
    last: int
    start: int
    stop: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)

    def edited(self, text: str) -> str:
        return _splice_edits(text, self.start, self.stop, self.edits)


@dataclass
class _SegmentTree:
    """Node ``i`` holds the sums of nodes ``2i`` and ``2i + 1``. The second half are the leaves."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: Sequence[Leaf]) -> Self:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + [*leaves] + [(0, 0)] * (width - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        for node in range(width - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``offset``, clamped to the text."""
        node = 1
        start = 0
        offset = min(max(offset, 0), self.chars[1] - 1)
        while node < len(self.chars) // 2:
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def regions(self, edits: Sequence[tuple[int, int, str]]) -> list[_EditRegion]:
        """Return the regions to re-encode. No edit touches the two characters at a region boundary."""
        regions = []
        for edit in edits:
            (first, start), (last, last_start) = self.leaf_at(
                edit[0] - 1
            ), self.leaf_at(edit[1])
            if not regions or first > regions[-1].last:
                regions.append(_EditRegion(first, last, start, start))
            regions[-1].last, regions[-1].stop = last, last_start + self.chars[last]
            regions[-1].edits.append(edit)
        return regions

    def with_leaves(self, changes: Sequence[tuple[_EditRegion, list[Leaf]]]) -> Self:
        """Replace each region's leaves in place, or rebuild the tree if the new ones do not fit."""
        if any(
            len(new_leaves) > region.last - region.first + 1
            for region, new_leaves in changes
        ):
            nodes = list(zip(self.chars, self.tokens))
            for region, new_leaves in reversed(changes):
                nodes[region.first : region.last + 1] = new_leaves
            return self.of([leaf for leaf in nodes[len(self.chars) // 2 :] if leaf[0]])
        for region, new_leaves in changes:
            leaf_iter = iter(new_leaves)
            for node in range(region.first, region.last + 1):
                self.chars[node], self.tokens[node] = next(leaf_iter, (0, 0))
                while node := node // 2:
                    self._add_up(node)
        return self


def _splice_edits(
    text: str, start: int, stop: int, edits: Sequence[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:stop]])


def _merge_overlapping_edits(
    edits: Sequence[Mapping | None], length: int
) -> Iterator[tuple[int, int, str]]:
    """Yield the edits in order, clipped to the text, merging overlaps into the earlier edit."""
    valid_edits = [
        e for e in edits if e and e["start"] is not None and e["end"] is not None
    ]
    pending = None
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], 0), length)
        end = min(max(edit["end"], start), length)
        if pending and start < pending[1]:
            pending = (pending[0], max(pending[1], end), pending[2])
            continue
        if pending:
            yield pending
        pending = (start, end, edit["replacement"] or "")
    if pending:
        yield pending


def _total(tree: Column) -> Column:
    return tree["tokens"][1].cast("long").alias("n_tokens")


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Add ``n_tokens``, and the ``token_tree`` to store with the text for :func:`apply_edits`.

    Texts are never truncated, and a null or empty text has no tokens. Rows are counted
    independently, so duplicate rows get the same count and empty input produces empty output.
    Other columns pass through; existing columns with the two new names are overwritten.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        trees = [
            _SegmentTree.of(vocabulary.leaves(text, segment_chars))
            for text in texts.to_pylist()
        ]
        return pa.array(map(vars, trees), _TREE_ARROW_TYPE)

    tree = text_udf(docs.sparkSession, build_trees, _TREE_TYPE)("text")
    return docs.withColumn("token_tree", tree).withColumn(
        "n_tokens", _total(col("token_tree"))
    )


def apply_edits(
    counted_df: DataFrame,
    edits: Column,
    vocabulary: Vocabulary,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Edit ``text`` and update the ``token_tree`` and ``n_tokens`` added by :func:`count_tokens`.

    ``edits`` is an array of ``start``, ``end`` and ``replacement`` structs. Offsets are code points
    in the current text, end-exclusive. ``reencoded_chars`` is the number of characters re-encoded.

    Null arrays and edits without a start or an end are no-ops, a null replacement deletes the span,
    and a null text is treated as empty. Spans are clipped to the text. Overlapping edits are merged
    and use the first edit's replacement. Other columns pass through.
    """

    def edit_row(
        text: str, stored_tree: Mapping | None, row_edits: Sequence | None
    ) -> tuple:
        tree = _SegmentTree(**stored_tree) if stored_tree else None
        if not tree or tree.chars[1] != len(text):
            raise ValueError(
                "a text has no token tree or has changed without it; count it again"
            )
        merged_edits = list(_merge_overlapping_edits(row_edits or (), len(text)))
        changes = [
            (region, vocabulary.leaves(region.edited(text), segment_chars))
            for region in tree.regions(merged_edits)
        ]
        edited_text = (
            _splice_edits(text, 0, len(text), merged_edits) if merged_edits else None
        )
        reencoded_chars = sum(chars for _, leaves in changes for chars, _ in leaves)
        return edited_text, vars(tree.with_leaves(changes)), reencoded_chars

    def edit_batch(*columns: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"text": pa.string(), "tree": _TREE_ARROW_TYPE, "reencoded": pa.int64()}
        )
        return pa.array(
            map(edit_row, *[column.to_pylist() for column in columns]), result_type
        )

    edit_udf = text_udf(
        counted_df.sparkSession,
        edit_batch,
        f"text string, tree {_TREE_TYPE}, reencoded long",
    )
    edited_df = counted_df.select(
        row_struct(),
        prevent_inlining(edit_udf("text", "token_tree", edits)).alias("new"),
    )
    updated_row = (
        col("row")
        .withField("text", coalesce("new.text", "row.text"))
        .withField("token_tree", col("new.tree"))
        .withField("n_tokens", _total(col("new.tree")))
        .withField("reencoded_chars", col("new.reencoded"))
    )
    return edited_df.select(updated_row.alias("row")).select("row.*")


def query_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after its secrets are redacted for training."""
    vocabulary = Vocabulary(spark)
    docs = read_table(spark, data_dir, "documents")
    scanned_df = docs.select(
        "doc_id", "text", pattern_secrets(spark, "text").alias("secrets")
    )
    counted_df = count_tokens(scanned_df, vocabulary).withColumn(
        "original", col("n_tokens")
    )
    redactions = transform(
        "secrets", lambda span: span.withField("replacement", lit(REDACTION))
    )
    return apply_edits(counted_df, redactions, vocabulary).select(
        "doc_id",
        col("original").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_redacted"),
        "reencoded_chars",
    )
