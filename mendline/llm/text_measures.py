"""Text quality metrics, computed per row with column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from mendline.llm.texts import WORD_PATTERN, let

REPEAT_WINDOW = 3


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text, with words split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols`` and ``n_capitals``: the number of characters in ``#*$%&|<>`` and of uppercase letters;
    - ``n_lines`` and ``n_dup_lines``: the number of non-blank lines and how many of them duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by repeated trigrams, including the first occurrence.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words,
        lambda bound_words: let(
            lines, lambda bound_lines: build_metrics(bound_words, bound_lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, so even repetitive text is O(n log n)."""

    def build_ngram(start: Column) -> Column:
        joined = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(joined.cast("binary").alias("words"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def get_word_positions(index: Column) -> Column:
            starts = (sorted_ngrams[index - 1]["start"], sorted_ngrams[index]["start"])
            return array(
                *(start + offset for start in starts for offset in range(REPEAT_WINDOW))
            )

        indices = sequence(lit(1), size(sorted_ngrams) - 1)
        duplicate_indices = F.filter(
            indices,
            lambda index: sorted_ngrams[index]["words"]
            == sorted_ngrams[index - 1]["words"],
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return let(
        sort_array(
            transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
        ),
        count_covered_words,
    )
