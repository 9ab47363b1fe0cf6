from datetime import date

from pyspark.sql import functions as F

from daybook.functions import times, words
from tests.support import make_timestamp, make_df, collect_tuples

# Daylight saving time skips the first hour of this day in the session time zone.
DST_START_DATE = date(2018, 11, 4)


def assert_function_results(spark, function, schema, cases):
    input_df = make_df(
        spark, [key if isinstance(key, tuple) else (key,) for key in cases], schema
    )
    results = collect_tuples(input_df.select(function(*map(F.col, input_df.columns))))
    assert {key: result for key, (result,) in zip(cases, results)} == cases


def test_round_hour_rounds_half_up_and_wraps_at_midnight(spark):
    hours = {"00:10": 0, "09:29": 9, "09:30": 10, "23:29": 23, "23:30": 0}
    cases = {
        make_timestamp(DST_START_DATE, time_str): hour
        for time_str, hour in hours.items()
    }
    assert_function_results(spark, times.round_hour, "t TIMESTAMP_NTZ", cases)


def test_seconds_between_is_signed_and_ignores_dst(spark):
    start = make_timestamp(DST_START_DATE, "00:30")
    end = make_timestamp(DST_START_DATE, "02:00")
    cases = {(start, end): 5400, (end, start): -5400, (end, end): 0}
    assert_function_results(
        spark, times.seconds_between, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", cases
    )


def test_weekday_number_requires_exact_label(spark):
    cases = {"Domingo": 1, "Sábado": 7, "Segunda": None, "sábado": None, None: None}
    assert_function_results(spark, times.weekday_number, "t STRING", cases)


def test_tokenization_preserves_accents_and_removes_stop_words(spark):
    cases = {
        "Reunião COM o Ministro da SAÚDE": ["reunião", "ministro", "saúde"],
        "nº 12/2020, a_b x reunião reunião": [
            "nº",
            "12",
            "2020",
            "a_b",
            "reunião",
            "reunião",
        ],
        "Reunia\N{COMBINING TILDE}o": ["reunia"],
        "ΟΔΟΣ 岚汀": ["οδος", "岚汀"],
        "": [],
        None: None,
    }

    def tokenize_without_stop_words(text):
        return words.remove_stop_words(words.tokenize(text), ["com", "da", "com"])

    assert_function_results(spark, tokenize_without_stop_words, "t STRING", cases)


def test_spelling_key_normalizes_text(spark):
    cases = {
        " Paço  de\N{NO-BREAK SPACE}VALDURÉM! ": "paco de valdurem",
        "Pac\N{COMBINING CEDILLA}o, 9º": "paco 9º",
        "—": "",
        None: None,
    }
    assert_function_results(spark, words.spelling_key, "t STRING", cases)
