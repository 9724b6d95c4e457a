"""Tests for the word frequency plans."""

from tallymill.plans import words
from tests.support import to_multiset, make_numbered_lines_df, collect_rows, table


def texts(spark, *values):
    return table(spark, "text STRING", [(value,) for value in values])


def test_top_words_excludes_stop_words_and_counts_repeated_words(spark):
    stop_words = words.parse_stop_words(
        make_numbered_lines_df(spark, ["the, a nd,the", "of"])
    )
    input_df = texts(
        spark, "The cat and THE Cat_of\ncat9dog", None, "[end] x x x café", "dog"
    )
    assert collect_rows(words.top_words(input_df, stop_words)) == [
        ("cat", 3),
        ("dog", 2),
        ("caf", 1),
        ("end", 1),
    ]
    assert collect_rows(words.top_words(input_df, stop_words, k=3))[-1] == ("caf", 1)


def test_lowercasing_does_not_convert_non_ascii_letters_to_ascii(spark):
    input_df = texts(spark, "\N{KELVIN SIGN}elvin")
    assert collect_rows(
        words.top_words(input_df, words.get_default_stop_words(spark))
    ) == [("elvin", 1)]


def test_count_words_can_preserve_case_and_digits(spark):
    counts_df = words.count_words(texts(spark, "a_1  A_1,a_1é"), words.WORD_CHARACTERS)
    assert to_multiset(counts_df) == to_multiset([("a_1", 2), ("A_1", 1)])


def test_non_bmp_letter_does_not_split_word(spark):
    word = "a\N{DESERET SMALL LETTER BEE}c"
    input_df = texts(spark, f" {word}\N{GRINNING FACE}{word}.", "", "?")
    assert collect_rows(words.count_words(input_df, words.ALL_LETTERS)) == [(word, 2)]


def test_vocabulary_preserves_accents_and_ranks_per_language(spark, either_size):
    input_df = table(
        spark,
        "lang STRING, text STRING",
        [("fr", "Été, été: l'eau é the mer"), (None, "ΟΔΟΣ οδος eau"), ("de", None)],
    )
    assert to_multiset(
        words.vocabulary(input_df, words.get_default_stop_words(spark))
    ) == to_multiset(
        [
            ("fr", "été", 2, 1),
            ("fr", "eau", 1, 2),
            ("fr", "mer", 1, 2),
            (None, "οδος", 2, 1),
            (None, "eau", 1, 2),
        ]
    )
