"""Lexicon-based toxicity scoring with fuzzy matching and context weighting."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.llm.batches import map_texts, to_list_array
from tundish.llm.corpus import documents
from tundish.llm.fuzzy_trie import FuzzyTrie
from tundish.llm.words import TokenizedTexts, build_word_byte_table

# These replace letters in obfuscated words, so treat them as word characters.
_OBFUSCATION_CHARS = string.digits + "@$*"
_WORD_BYTE_TABLE = build_word_byte_table(string.ascii_letters + _OBFUSCATION_CHARS)

_REPEATED_LETTERS_PATTERN = "|".join(
    f"{letter}{{3,}}" for letter in string.ascii_lowercase
)

# Context cues indicating that a term is only being mentioned, or is directed at the reader.
REPORTING_WORDS = (
    "called",
    "insult",
    "quote",
    "quoted",
    "said",
    "says",
    "slur",
    "term",
    "word",
)
SECOND_PERSON_WORDS = ("you", "your", "youre", "yourself")

_MATCH_SCHEMA = "position: int, word: string, term: string, edits: int, quoted: boolean, score: double"


@dataclass(frozen=True)
class Term:
    """A lowercase lexicon entry with toxicity probabilities for exact and misspelt matches."""

    word: str
    weight: float = 0.9
    misspelt_weight: float = 0.7

    @property
    def edits(self) -> int:
        """The maximum edit distance allowed for this term.

        Short terms are too similar to benign words to allow edits beyond those from
        :func:`_generate_obfuscations`.
        """
        return 0 if len(self.word) < 5 else 1 if len(self.word) < 9 else 2


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms, with weight overrides in ``known`` for fuzzy matches that are real words.

    Long texts produce more false positives, so a document's log odds are shifted by ``bias`` plus
    ``length_slope`` times its :func:`log_length`.
    """

    terms: Sequence[Term]
    known: Mapping[str, float] = field(default_factory=dict)
    bias: float = 0.0
    length_slope: float = 0.0

    def trie(self) -> FuzzyTrie:
        words = [term.word for term in self.terms]
        max_edits = [term.edits for term in self.terms]
        return FuzzyTrie(words, max_edits, swaps=True)


@dataclass(frozen=True)
class ContextWeights:
    """Log-odds adjustments for a match's context, using ``window`` words on either side."""

    window: int = 5
    quoted: float = -3.0
    reported: float = -2.5
    addressed: float = 1.5
    reporting_words: Sequence[str] = REPORTING_WORDS
    addressing_words: Sequence[str] = SECOND_PERSON_WORDS


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, context: ContextWeights = ContextWeights()
) -> DataFrame:
    """Return each document's ``matches`` and ``score``, the probability that any match is toxic.

    Words match a term within its edit distance, allowing for transposed and repeated letters. A
    match's score starts at the term's weight, decreases inside quotes or near a reporting word, and
    increases near a second-person word. No text is shuffled. Texts with no matches, including null
    and empty ones, score 0; the package's other rules for edge-case rows also apply.
    """
    trie = lexicon.trie()

    def score_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        words = tokenize_normalized(batch["text"])
        codes, vocabulary = words.coded()
        vocabulary = vocabulary.view(pa.large_string())
        term_ids, edits = find_nearest_terms(trie, vocabulary)
        weights = np.zeros(len(vocabulary))
        for code in np.flatnonzero(term_ids >= 0):
            term = lexicon.terms[term_ids[code]]
            default_weight = term.misspelt_weight if edits[code] else term.weight
            weights[code] = lexicon.known.get(vocabulary[code].as_py(), default_weight)

        positions = np.flatnonzero(weights[codes] > 0)
        rows = words.rows(positions)
        match_codes = codes[positions]
        quoted = _is_quoted(words, positions)
        neighbours = positions[:, None] + np.arange(-context.window, context.window + 1)
        neighbours = codes[
            neighbours.clip(words.bounds[rows, None], words.bounds[rows + 1, None] - 1)
        ]

        def has_nearby_cue(cues: Sequence[str]) -> np.ndarray:
            is_cue = pc.is_in(vocabulary, pa.array(cues, pa.large_string()))
            return is_cue.to_numpy(zero_copy_only=False)[neighbours].any(axis=1)

        adjusted_weights = weights[match_codes] * np.exp(
            context.quoted * quoted
            + context.reported * has_nearby_cue(context.reporting_words)
            + context.addressed * (has_nearby_cue(context.addressing_words) & ~quoted)
        )
        match_probs = adjusted_weights / (adjusted_weights + 1 - weights[match_codes])
        benign_probs = np.ones(len(batch))
        np.multiply.at(benign_probs, rows, 1 - match_probs)
        logit_shift = lexicon.bias + lexicon.length_slope * log_length(words.counts)
        toxic_mass = (1 - benign_probs) * np.exp(logit_shift)
        matches = {
            "position": positions - words.bounds[rows],
            "word": vocabulary.take(match_codes),
            "term": pa.array(
                [lexicon.terms[i].word for i in term_ids[match_codes]], pa.string()
            ),
            "edits": edits[match_codes],
            "quoted": quoted,
            "score": match_probs,
        }
        yield {
            "doc_id": batch["doc_id"],
            "score": toxic_mass / (toxic_mass + benign_probs),
            "n_words": words.counts,
            "matches": to_list_array(
                pa.record_batch(matches).to_struct_array(), rows, len(batch)
            ),
        }

    schema = f"doc_id long, score double, n_words long, matches array<struct<{_MATCH_SCHEMA}>>"
    return map_texts(sanitize_utf8(documents(docs)), score_batch, schema)


def find_nearest_terms(
    trie: FuzzyTrie, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Match words like :meth:`FuzzyTrie.nearest`, also handling elongations such as "stuuuupid".

    Elongation and obfuscation each count as one extra edit, allowed even for short terms.
    """
    term_ids, edits = _match_nearest_or_obfuscated(trie, words)
    is_elongated = pc.match_substring_regex(words, _REPEATED_LETTERS_PATTERN).to_numpy(
        zero_copy_only=False
    )
    for run_length in (2, 1):
        indices = np.flatnonzero(is_elongated & (term_ids < 0))
        elongated = words.take(indices).to_pylist()
        shortened = [
            re.sub(_REPEATED_LETTERS_PATTERN, lambda run: run[0][:run_length], word)
            for word in elongated
        ]
        term_ids[indices], base_edits = _match_nearest_or_obfuscated(
            trie, pa.array(shortened, pa.string())
        )
        edits[indices] = base_edits + (base_edits >= 0)
    return term_ids, edits


def _match_nearest_or_obfuscated(
    trie: FuzzyTrie, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    term_ids, edits = trie.nearest(words)
    variants = [
        (word, i)
        for i, term in enumerate(trie.terms)
        for word in _generate_obfuscations(term)
    ]
    indices = pc.index_in(words, pa.array([word for word, _ in variants], words.type))
    variant_term_ids = np.array([*(i for _, i in variants), -1])[
        indices.fill_null(-1).to_numpy()
    ]
    is_obfuscated = (term_ids < 0) & (variant_term_ids >= 0)
    return np.where(is_obfuscated, variant_term_ids, term_ids), np.where(
        is_obfuscated, 1, edits
    )


def _generate_obfuscations(term: str) -> Iterator[str]:
    """Yield obfuscated variants of a four-letter term that rarely collide with benign words.

    Each variant substitutes or inserts one obfuscation character, or doubles a letter.
    """
    if len(term) == 4:
        for i in range(len(term) + 1):
            prefix, letter, suffix = term[:i], term[i : i + 1], term[i + 1 :]
            yield from (prefix + char + suffix for char in _OBFUSCATION_CHARS)
            yield from (
                prefix + char + letter + suffix for char in _OBFUSCATION_CHARS + letter
            )


def log_length(n_words: np.ndarray) -> np.ndarray:
    """Return the log word count, centred so that a 100-word text maps to 0."""
    return np.log(np.maximum(n_words, 1) / 100)


def sanitize_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences in ``text``, as required by :func:`tokenize_normalized`."""
    return docs.withColumn("text", F.make_valid_utf8("text"))


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, converting typographic quotes to ASCII quotes."""
    texts = pc.replace_substring_regex(texts, "[“”„«»]", '"')
    texts = pc.replace_substring_regex(
        texts, r"[$*@]{3,}|\*\*|[^\x00-\x7F\pL\pM\pN]", " "
    )
    return TokenizedTexts(pc.utf8_lower(texts), _WORD_BYTE_TABLE)


def _is_quoted(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    """Return whether each word at ``positions`` is inside quotes that open and close on its line."""
    quotes = np.flatnonzero(words.data == ord('"'))
    starts = words.starts[positions]
    line_bounds = np.union1d(np.flatnonzero(words.data == ord("\n")), words.offsets)
    line = np.searchsorted(line_bounds, starts, "right")
    first_quote, next_quote, end_quote = np.searchsorted(
        quotes, [line_bounds[line - 1], starts, line_bounds[line]]
    )
    return ((next_quote - first_quote) % 2 == 1) & (end_quote > next_quote)
