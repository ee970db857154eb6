"""Per-document text features (counts and ratios), computed with Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.llm.frames import NON_SPACE, let, words

_NGRAM_SIZE = 8
# Maps each ratio to its (numerator, denominator) columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
FEATURES = ("n_words", *_RATIOS)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, counts over the full ``text`` and the ratios in ``FEATURES`` for each input row.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` non-blank
    lines, ``n_dup_lines`` non-blank lines that duplicate an earlier one, and ``n_repeat_words`` words in 8-grams that
    occur more than once. All statistics are zero for null or empty text. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    # The counted character classes are sparse, so prefilter the text once instead of scanning all of it per class.
    special_chars = F.regexp_replace(text, "[a-z ]+", "")
    parts = F.array(
        F.struct(
            words(text).alias("words"),
            lines.alias("lines"),
            special_chars.alias("marks"),
        )
    )
    counts = F.transform(
        parts, lambda part: _build_counts_struct(part.words, part.lines, part.marks)
    )
    ratios = {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in _RATIOS.items()
    }
    return (
        docs.select("doc_id", "text")
        .select("doc_id", F.inline(counts))
        .withColumns(ratios)
    )


def _build_counts_struct(
    tokens: Column, lines: Column, special_chars: Column
) -> Column:
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(special_chars, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(tokens) > _NGRAM_SIZE,
            let(_build_ngrams(tokens), _count_words_in_repeats),
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_capitals": F.regexp_count(special_chars, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(special_chars, F.lit(r"\p{Nd}")),
        "n_punctuation": F.regexp_count(special_chars, F.lit(r"\p{P}")),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _build_ngrams(tokens: Column) -> Column:
    """Build all n-grams of ``_NGRAM_SIZE`` words. Avoids ``slice``, which would copy the whole array per n-gram."""
    starts = F.sequence(F.lit(0), F.size(tokens) - _NGRAM_SIZE)
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(_NGRAM_SIZE))
        ),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1).text == ngram.text) | (
                F.get(sorted_ngrams, i + 1).text == ngram.text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_NGRAM_SIZE)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed_ngrams = F.transform(
        windows, lambda text, start: F.struct(text.alias("text"), start.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)
