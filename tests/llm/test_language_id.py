"""Tests for language identification, evaluated on held-out texts."""

import pytest

from farelake.llm import queries
from farelake.llm.language_id import identify_language, learn_dictionaries
from farelake.sources.tables import read_table
from tests.llm.support import SYLLABLES, generate_text, table
from tests.support import values

EXAMPLES = [
    (generate_text(n, language=language), language)
    for language in SYLLABLES
    for n in range(20)
]


def predict_languages(
    spark, dictionaries: dict[str, bytes], texts: list[str | None]
) -> list[tuple]:
    docs = table(
        spark,
        [(n, text, 1) for n, text in enumerate(texts)],
        "doc_id long, text string, lang_pred int",
    )
    predictions = values(
        identify_language(docs, dictionaries),
        "doc_id",
        "lang_pred",
        "rejected",
        "margin",
    )
    assert all(0 <= margin <= 1 for *_, margin in predictions)
    return [row[1:3] for row in predictions]


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    invalid_rows = [(None, "void"), ("12 34", "digits"), (generate_text(1), None)]
    return learn_dictionaries(
        table(spark, EXAMPLES + invalid_rows, "text string, lang string")
    )


def test_identifies_unseen_texts_of_any_length_and_case(spark, dictionaries):
    texts = [
        generate_text(100, n_words, language)
        for language in SYLLABLES
        for n_words in (12, 120, 30_000)
    ]
    expected = [(language, False) for language in SYLLABLES for _ in range(3)]

    assert dictionaries.keys() == SYLLABLES.keys()
    assert (
        predict_languages(spark, dictionaries, texts + [text.upper() for text in texts])
        == expected * 2
    )


def test_prediction_uses_full_text_not_just_prefix(spark, dictionaries):
    mixed_text = f"{generate_text(1, 1000, 'north')} {generate_text(2, 5000, 'south')}"

    assert predict_languages(spark, dictionaries, [mixed_text]) == [("south", False)]


def test_rejects_texts_without_letters_or_in_unknown_script(spark, dictionaries):
    *no_letters, unknown_script = predict_languages(
        spark, dictionaries, [None, "", "12 ½ !? 😀", "日本語の文章です。今日は晴れ。"]
    )

    assert no_letters == [("und", True)] * 3
    assert unknown_script[0] in SYLLABLES and unknown_script[1]


def test_handles_ties_single_language_and_empty_inputs(spark, dictionaries):
    north_dictionary = dictionaries["north"]
    text = generate_text(100)

    assert predict_languages(
        spark, {"b": north_dictionary, "a": north_dictionary}, [text]
    ) == [("a", True)]
    assert predict_languages(spark, {"north": north_dictionary}, [text]) == [
        ("north", False)
    ]
    assert predict_languages(
        spark, learn_dictionaries(table(spark, [], "text string, lang string")), [text]
    ) == [("und", True)]
    assert predict_languages(spark, dictionaries, []) == []


def test_training_enforces_limits_and_ignores_row_order(spark):
    ordered_df, reversed_df = (
        table(spark, rows, "text string, lang string")
        for rows in (EXAMPLES, EXAMPLES[::-1])
    )

    learned = learn_dictionaries(ordered_df, docs_per_language=5, dictionary_bytes=3000)

    assert learned == learn_dictionaries(
        reversed_df, docs_per_language=5, dictionary_bytes=3000
    )
    assert set(map(len, learned.values())) == {3000}
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_dictionaries(ordered_df, docs_per_language=5, max_languages=2)


def test_learns_language_with_mostly_duplicate_or_empty_rows(spark):
    noise_rows = [(generate_text(0, 12), "north")] * 5000 + [
        (None, "south"),
        ("12 34", "south"),
    ] * 2500

    learned = learn_dictionaries(
        table(spark, EXAMPLES + noise_rows, "text string, lang string"),
        docs_per_language=5,
    )

    assert learned.keys() == SYLLABLES.keys()
    assert min(map(len, learned.values())) > 2500


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = (
        queries.language_id(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .toPandas()
    )

    held_out = predictions[predictions.held_out]
    assert len(held_out) == pytest.approx(len(predictions) / 3, rel=0.2)
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
    assert held_out.rejected.mean() < 0.03
