"""Character-level Markov models that distinguish random strings from identifiers, trained and scored in Spark SQL."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    expr,
    initcap,
    inline,
    instr,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract_all,
    repeat,
    replace,
    sha1,
    sha2,
    split,
    struct,
    substring,
    translate,
    unhex,
    upper,
    zip_with,
)

from mendline.llm.sampling import sample_wide_rows
from mendline.llm.texts import let
from mendline.operators.frames import union_all

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-",
    "+/=",
)
ALPHABET = "".join(_CHAR_CLASSES)
_BACKOFF = 0.2

# Words that are common in source code identifiers, regardless of the corpus language.
CODE_WORDS = """
    abstract access account add address api application array async auth base batch block buffer build byte cache
    callback change check class client column command component config connection content context controller count
    create current data database default delete display document download element enable error event exception export
    factory field file filter find format frame function get group handler hash header helper http id image index
    input instance interface item job json key layout length library list load local lock log manager map max message
    method model module name network next node number object offset option output package page parse path post
    process project property provider public query queue read request resource response result return runtime schema
    search server service session set settings size source start state status stream string system table task test
    text thread timeout type update url user util value version view widget window work write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Holds the log-likelihood ratio, random versus ordinary, of every transition between ``ALPHABET`` characters."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Fit one first-order Markov model per class to the ``(token, is_random)`` samples.

        Only bigram counts are collected to the driver. Rows containing a null are ignored. With no samples, the two
        models are identical and every log ratio is 0.
        """
        bigrams = samples.select(
            "is_random", explode(_transition_indices(col("token"))).alias("pair")
        ).dropna()
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram_index, count in (
            bigrams.groupBy("is_random", "pair").count().collect()
        ):
            first, second = divmod(bigram_index, len(ALPHABET))
            counts[bool(is_random)][ALPHABET[first], ALPHABET[second]] = count
        random_probs = _smoothed_transition_probabilities(counts[True])
        ordinary_probs = _smoothed_transition_probabilities(counts[False])
        return cls(
            tuple(
                round(math.log(p / q), 3) for p, q in zip(random_probs, ordinary_probs)
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, that the token is random. Non-``ALPHABET`` characters add 0."""
        indices = array_compact(_transition_indices(token))
        lookup_table = expr(
            f"array({', '.join(f'{ratio}D' for ratio in self.log_ratios)})"
        )
        return let(
            lookup_table,
            lambda ratios: aggregate(indices, lit(0.0), lambda acc, i: acc + ratios[i]),
        )


def generate_labelled_samples(
    docs: DataFrame, max_docs: int = 300, max_identifiers: int = 5_000
) -> DataFrame:
    """Generate ``(token, is_random)`` samples for an unlabelled corpus, with labels that are correct by construction.

    Ordinary tokens come from up to ``max_identifiers`` word trigrams, taken from ``max_docs`` documents and from
    ``CODE_WORDS`` and joined using common naming conventions. They also include separator lines of one repeated
    character. Random tokens are hashes of the same trigrams, encoded in the alphabets typical of secret keys.
    """
    trigrams = regexp_extract_all(
        lower("text"), lit("[a-z]{1,30} [a-z]{1,30} [a-z]{1,30}"), 0
    )
    corpus_phrases = sample_wide_rows(
        docs.select("doc_id", "text"), "doc_id", max_docs
    ).select(explode(trigrams).alias("words"))
    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    sampled_words = (
        code_words[pmod(F.hash("id", lit(position)), len(CODE_WORDS))]
        for position in range(3)
    )
    code_phrases = docs.sparkSession.range(max_identifiers // 2).select(
        concat_ws(" ", *sampled_words).alias("words")
    )
    phrases = union_all(
        [
            corpus_phrases.orderBy(F.hash("words"), "words").limit(
                max_identifiers // 2
            ),
            code_phrases,
        ]
    )

    words = col("words")
    numeric_suffix = pmod(F.hash("words"), 2100).cast("string")
    ordinary_tokens = [
        *(
            replace(words, lit(" "), lit(separator))
            for separator in ("", "_", "-", "/")
        ),
        *(replace(upper(words), lit(" "), lit(separator)) for separator in ("", "_")),
        *(replace(initcap(words), lit(" "), lit(separator)) for separator in ("", "-")),
        replace(concat_ws(" ", words, numeric_suffix), lit(" "), lit("_")),
        repeat(substring(lit(ALPHABET), pmod(F.hash(words), len(ALPHABET)) + 1, 1), 16),
    ]
    base64 = F.base64(unhex(sha2(words, 384)))
    alphanumeric = translate(base64, "+/", "")
    random_tokens = [
        base64,
        translate(base64, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    random_tokens.append(sha1(words))
    labelled_tokens = (
        struct(token.alias("token"), lit(is_random).alias("is_random"))
        for is_random, tokens in ((False, ordinary_tokens), (True, random_tokens))
        for token in tokens
    )
    return phrases.select(inline(array(*labelled_tokens)))


def _transition_indices(token: Column) -> Column:
    """Return each character bigram's transition table index, or null if either character is not in ``ALPHABET``."""

    def char_index(char: Column) -> Column:
        return nullif(instr(lit(ALPHABET), char), lit(0)) - 1

    chars, next_chars = (
        regexp_extract_all(token, lit(pattern), 0)
        for pattern in ("(?s).", "(?s)(?!^).")
    )
    return zip_with(
        chars,
        next_chars,
        lambda first, second: char_index(first) * len(ALPHABET) + char_index(second),
    )


def _smoothed_transition_probabilities(counts: Counter) -> list[float]:
    """Return every transition probability, smoothed towards the transition probability between character classes."""
    probs = []
    for from_class in _CHAR_CLASSES:
        class_counts = {
            to_class: 1 + sum(counts[a, b] for a in from_class for b in to_class)
            for to_class in _CHAR_CLASSES
        }
        backoff_probs = [
            class_counts[to_class] / sum(class_counts.values()) / len(to_class)
            for to_class in _CHAR_CLASSES
            for _ in to_class
        ]
        for first in from_class:
            total = sum(counts[first, second] for second in ALPHABET)
            prior_weight = _BACKOFF * total + len(ALPHABET)
            probs += [
                (counts[first, second] + prior_weight * p) / (total + prior_weight)
                for second, p in zip(ALPHABET, backoff_probs)
            ]
    return probs
