"""Detect license notices, even when they are rewrapped, commented out or slightly reworded.

Words are ASCII-lowercased runs of digits, letters and non-ASCII characters, so layout and
punctuation are ignored. A token is a word bigram. Texts are split into blocks of tokens with 50%
overlap, and a block matches a template if it contains enough of the template's tokens. Block size
scales with template length, so the same method handles both titles and full license texts.

Blocks are matched to templates with an exact set-similarity join (Xiao, Wang, Lin and Yu, 2008).
Tokens are sorted by ascending frequency across all blocks. A block must contain a token from the
template's prefix in that order (prefix filter), be large enough (length filter), and have enough
tokens left after the first shared one (positional filter). Only then are the sets intersected.
None of the three filters introduces false negatives.

Everything runs as Spark expressions, and texts are read once and never shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from afterclinic.llm.license_templates import PHRASES, TEMPLATES, LicenseText
from afterclinic.llm.support.columns import ascii_lower, let, empty_if_null, with_fields
from afterclinic.llm.support.tables import store

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Capping the total template tokens bounds the broadcast index and the counts sent to the driver.
MAX_TEMPLATE_TOKENS = 50_000

_PREFIX_SCHEMA = (
    "token: string, half: int, template: int, place: int, size: int, needed: int"
)
_TEMPLATE_SCHEMA = "template: int, label: string, template_tokens: array<string>"


@dataclass(frozen=True)
class LicenseScanner:
    """Scans full texts of any length for license names and templates.

    Null texts are treated as empty. Each input row is a separate document, even if its `doc_id` is
    null or duplicated. Other columns are ignored, and empty input produces no rows.

    Attributes:
        templates: Texts to match approximately, from two words up to a full license.
        phrases: License names that must match word for word.
        percent: Minimum percentage of a template's distinct tokens that a block must contain.
        half_block: Stride between blocks, in tokens. For longer templates it is doubled until the
            template fits, so every occurrence is fully contained in some block.
    """

    templates: Sequence[LicenseText] = TEMPLATES
    phrases: Sequence[LicenseText] = PHRASES
    percent: int = 80
    half_block: int = 40

    def __post_init__(self) -> None:
        if min(self._lengths, default=0) < 1:
            raise ValueError("give templates of two words or more")
        if sum(self._lengths) > MAX_TEMPLATE_TOKENS:
            raise ValueError(
                f"the templates have more than {MAX_TEMPLATE_TOKENS} tokens"
            )
        if self.half_block < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "half_block must be positive and percent between 1 and 100"
            )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with the licenses it names or quotes.

        Returns:
            A DataFrame with `doc_id`, `n_words` and the columns below. Labels are deduplicated,
            sorted and comma-separated.

            - `n_base`: Number of phrase matches.
            - `first_word`, `last_word`: Zero-based start positions of the first and last phrase
              matches, or null if there are none.
            - `base_labels`: Labels of the matching phrases.
            - `labels`: Labels of the matching phrases and templates.
            - `score`: 1 if a phrase matches, otherwise the highest containment among matching
              templates, or 0 if nothing matches.
        """
        parsed_docs = self._read(docs)
        doc_matches = self._join(parsed_docs).groupBy("row")
        doc_matches = doc_matches.agg(
            collect_set("label").alias("found"), F.max("containment").alias("best")
        )
        all_labels = array_union("named", coalesce("found", array()))
        return parsed_docs.join(doc_matches, "row", "left").select(
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            array_join(sort_array("named"), ",").alias("base_labels"),
            array_join(sort_array(all_labels), ",").alias("labels"),
            coalesce(when(col("n_base") > 0, 1.0), "best", lit(0.0)).alias("score"),
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return every matching (block, template) pair, including ties.

        Returns:
            `doc_id`, the block's word range [`start_word`, `end_word`), the `template` index and
            its `label`, and `containment`, the fraction of template tokens found in the block.
        """
        start = col("block").cast("long") * col("half")
        end = least(start + 2 * col("half") + 1, "n_words")
        bounds = start.alias("start_word"), end.alias("end_word")
        matches = self._join(self._read(docs))
        return matches.select("doc_id", *bounds, "template", "label", "containment")

    @cached_property
    def _token_sets(self) -> list[set[str]]:
        return [
            set(map(" ".join, pairwise(_tokenize(text)))) for _, text in self.templates
        ]

    @cached_property
    def _lengths(self) -> list[int]:
        return [len(_tokenize(text)) - 1 for _, text in self.templates]

    @cached_property
    def _halves(self) -> list[int]:
        """The stride (half the block size) for each template, in tokens."""
        return [
            self.half_block << ((n - 1) // self.half_block).bit_length()
            for n in self._lengths
        ]

    @cached_property
    def _vocabularies(self) -> dict[int, set[str]]:
        """A mapping from each stride to the tokens of all templates that use it."""
        vocabularies = {}
        for stride, tokens in zip(self._halves, self._token_sets):
            vocabularies.setdefault(stride, set()).update(tokens)
        return vocabularies

    def _read(self, docs: DataFrame) -> DataFrame:
        """Extract the phrase matches and `blocks` of each `row` in a single pass over the texts."""

        def extract_features(words: Column) -> Column:
            blocks = (self._blocks(words, stride) for stride in self._vocabularies)
            return struct(
                size(words).cast("long").alias("n_words"),
                self._places(words).alias("places"),
                concat(*blocks).alias("blocks"),
            )

        words = regexp_extract_all(
            ascii_lower(empty_if_null("text")), lit(WORD_PATTERN), 0
        )
        features = with_fields(
            docs.select("doc_id", "text"), let(words, extract_features)
        )
        parsed_docs = features.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_words",
            size("places").cast("long").alias("n_base"),
            array_min("places.word").cast("long").alias("first_word"),
            array_max("places.word").cast("long").alias("last_word"),
            array_distinct("places.label").alias("named"),
            "blocks",
        )
        return store(parsed_docs)

    def _places(self, words: Column) -> Column:
        """Return the start position (`word`) and `label` of each phrase match."""
        phrases = [
            (label, phrase_words)
            for label, text in self.phrases
            if (phrase_words := _tokenize(text))
        ]
        first_words = [phrase_words[0] for _, phrase_words in phrases]

        def match_phrase(starts: Column, label: str, phrase: list[str]) -> Column:
            positions = F.filter(
                starts, lambda i: F.slice(words, i + 1, len(phrase)) == lit(phrase)
            )
            label_col = lit(label).alias("label")
            return transform(positions, lambda i: struct(i.alias("word"), label_col))

        empty_matches = array().cast("array<struct<word: int, label: string>>")
        return let(
            F.filter(
                sequence(lit(0), size(words)), lambda i: get(words, i).isin(first_words)
            ),
            lambda starts: concat(
                empty_matches, *[match_phrase(starts, *entry) for entry in phrases]
            ),
        )

    def _blocks(self, words: Column, stride: int) -> Column:
        """Build the blocks for one stride, keeping only distinct tokens used by its templates."""
        vocabulary = sorted(self._vocabularies[stride])
        first_words = sorted({token.split(" ")[0] for token in vocabulary})

        def extract_tokens(segment: Column) -> Column:
            def build_bigram(word: Column, i: Column) -> Column:
                return when(
                    word.isin(first_words), concat(word, lit(" "), get(segment, i + 1))
                )

            return F.filter(
                transform(segment, build_bigram), lambda bigram: bigram.isin(vocabulary)
            )

        def merge_adjacent(half_blocks: Column) -> Column:
            def build_block(i: Column) -> Column:
                tokens = array_union(
                    half_blocks[i], coalesce(get(half_blocks, i + 1), array())
                )
                return struct(
                    lit(stride).alias("half"), i.alias("block"), tokens.alias("tokens")
                )

            indices = sequence(lit(0), greatest(size(half_blocks) - 2, lit(0)))
            return F.filter(
                transform(indices, build_block), lambda block: size(block["tokens"]) > 0
            )

        starts = sequence(lit(1), greatest(size(words) - 1, lit(1)), lit(stride))
        half_blocks = transform(
            starts, lambda i: let(F.slice(words, i, stride + 1), extract_tokens)
        )
        return let(half_blocks, merge_adjacent)

    def _join(self, parsed_docs: DataFrame) -> DataFrame:
        """Run the set-similarity join, returning each matching (block, template) pair once."""
        spark = parsed_docs.sparkSession
        blocks = parsed_docs.select("row", "doc_id", "n_words", inline("blocks"))
        counts = dict(blocks.select(explode("tokens")).groupBy("col").count().collect())

        def sort_by_frequency(tokens: set[str]) -> list[str]:
            return sorted(tokens, key=lambda token: (counts.get(token, 0), token))

        sorted_tokens = list(map(sort_by_frequency, self._token_sets))
        entries = self._prefix_entries(sorted_tokens)
        sorted_vocabs = {
            stride: sort_by_frequency(tokens)
            for stride, tokens in self._vocabularies.items()
        }
        prefix_index = _broadcast_rows(spark, entries, _PREFIX_SCHEMA)
        prefix_matches = _probe_tokens(blocks, entries, sorted_vocabs).join(
            prefix_index, ["token", "half"]
        )

        block_tokens = col("own")
        block_pos = col("own_place")
        min_overlap = col("needed")
        template_tokens = col("template_tokens")
        template_pos = col("place")
        template_size = col("size")
        length_filter = size(block_tokens) >= min_overlap
        positional_filter = (
            least(size(block_tokens) - block_pos, template_size - template_pos)
            >= min_overlap
        )
        templates = [
            {
                "template": template_id,
                "label": label,
                "template_tokens": sorted_tokens[template_id],
            }
            for template_id, (label, _) in enumerate(self.templates)
        ]
        candidates = prefix_matches.filter(length_filter & positional_filter)
        candidates = candidates.join(
            _broadcast_rows(spark, templates, _TEMPLATE_SCHEMA), "template"
        )

        is_duplicate_pair = arrays_overlap(
            F.slice(block_tokens, 1, block_pos),
            F.slice(template_tokens, 1, template_pos),
        )
        overlap = size(array_intersect(block_tokens, template_tokens))
        matches = candidates.filter(~is_duplicate_pair & (overlap >= min_overlap))
        return matches.withColumn("containment", overlap / template_size)

    def _prefix_entries(self, sorted_tokens: list[list[str]]) -> list[dict]:
        """Index each template by its k + 1 rarest tokens, where a match may be missing up to k."""
        entries = []
        for template_id, (stride, tokens) in enumerate(
            zip(self._halves, sorted_tokens)
        ):
            min_overlap = -(-len(tokens) * self.percent // 100)
            metadata = {
                "half": stride,
                "template": template_id,
                "size": len(tokens),
                "needed": min_overlap,
            }
            for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
                entries.append(metadata | {"token": token, "place": position})
        return entries


def _probe_tokens(
    blocks: DataFrame, entries: list[dict], sorted_vocabs: dict[int, list[str]]
) -> DataFrame:
    """Explode each candidate block's sorted tokens (`own`) into `token` and index `own_place`."""
    predicates, vocab_cases = [], []
    for stride, tokens in sorted_vocabs.items():
        stride_entries, has_stride = [
            entry for entry in entries if entry["half"] == stride
        ], col("half") == stride
        length_filter = size("tokens") >= min(
            entry["needed"] for entry in stride_entries
        )
        predicates.append(
            has_stride
            & length_filter
            & _has_any_token({entry["token"] for entry in stride_entries})
        )
        vocab_cases.append(when(has_stride, split(lit(",".join(tokens)), ",")))
    # array_intersect preserves the order of its first argument.
    sorted_tokens = array_intersect(coalesce(*vocab_cases), "tokens").alias("own")
    probes = with_fields(
        blocks.filter(reduce(or_, predicates)), struct(sorted_tokens)
    ).drop("tokens")
    return probes.select("*", posexplode("own").alias("own_place", "token"))


def _has_any_token(tokens: set[str]) -> Column:
    return exists("tokens", lambda token: token.isin(sorted(tokens)))


def _broadcast_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Broadcast rows as a literal, which, unlike a local DataFrame, needs no Python workers."""
    literal = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return broadcast(spark.range(1, numPartitions=1).select(inline(literal)))


def _tokenize(text: str) -> list[str]:
    # Lowercase as bytes so that only A-Z are affected.
    return re.findall(WORD_PATTERN, text.encode().lower().decode())
