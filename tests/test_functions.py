from decimal import Decimal

from pyspark.sql import functions as F

from cartlake.functions.money import mean_amount, percentage
from cartlake.functions.parsing import iso_instant, strict_cast, with_json_fields
from cartlake.functions.text import is_valid_email, standard_channel, standard_country
from cartlake.functions.times import elapsed_seconds, week_of
from tests.support import at, make_df, rows


def assert_maps(spark, input_type, column_fn, expected):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
    result_df = input_df.select("value", column_fn(F.col("value")).alias("result"))
    assert dict(rows(result_df)) == expected


def test_known_countries_are_standardized_and_others_unchanged(spark):
    known = {" col ": "Colombia", "méxico": "México", "Pe": "Perú", "cl": "Chile"}
    known |= {"ecu": "Ecuador", "ARG": "Argentina"}
    unknown = [" Bolivia", "chile\t", "Me\u0301xico", "", None]
    assert_maps(
        spark, "string", standard_country, known | {name: name for name in unknown}
    )


def test_unknown_channels_are_trimmed_of_spaces_and_lowercased(spark):
    channels = {
        " WEBB": "web",
        "aap": "app",
        "Storee": "store",
        " TELÉFONO": "teléfono",
    }
    assert_maps(
        spark, "string", standard_channel, channels | {"Web\t": "web\t", None: None}
    )


def test_validates_email_format(spark):
    # Synthetic addresses.
    valid = ["a@b.c", "a.b@c.d.e", "ñ@é.ü", "a@b.c\n"]
    invalid = [
        "",
        "a@b",
        "a@.c",
        "@b.c",
        "a@b.",
        "a@@b.c",
        " a@b.c",
        "a@b.c\n\n",
        "a\t@b.c",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None}
    assert_maps(spark, "string", is_valid_email, expected)


def test_mean_rounds_to_six_decimal_places_then_two(spark):
    records = [
        ("49995.00", 10**7),
        ("-49995.00", 10**7),
        ("49994.99", 10**7),
        (None, 0),
    ]
    df = make_df(spark, "total decimal(20,2), n bigint", records)
    means = df.select("total", mean_amount(df.total, df.n))
    assert [mean for _, mean in rows(means)] == [
        None,
        Decimal("-0.01"),
        0,
        Decimal("0.01"),
    ]


def test_percentage_rounds_half_up(spark):
    expected = {1: Decimal("0.13"), 0: 0, 800: 100}
    assert_maps(
        spark, "bigint", lambda numerator: percentage(numerator, F.lit(800)), expected
    )


def test_weeks_start_on_monday(spark):
    expected = {
        at("2026-01-04 23:59:59"): at("2025-12-29"),
        at("2026-01-05"): at("2026-01-05"),
    }
    assert_maps(spark, "timestamp", week_of, expected)


def test_elapsed_seconds_floors_both_timestamps_to_seconds(spark):
    start = F.lit("1970-01-01 00:00:00.9").cast("timestamp")
    expected = {
        at("1970-01-01 00:00:01.1"): 1,
        at("1969-12-31 23:59:59.9"): -1,
        None: None,
    }
    assert_maps(spark, "timestamp", lambda end: elapsed_seconds(start, end), expected)


def test_strict_decimal_cast_requires_plain_notation_without_overflow(spark):
    valid = {"-7.125": "-7.13", "+.5": "0.5", "5.": "5"}
    valid |= {"0" * 50 + "1": "1", "0." + "9" * 60: "1"}
    invalid = ["1e2", " 1", "1\n", "12,50", "$4", ".", "99999999.995", "9" * 60, "١"]
    expected = {text: Decimal(price) for text, price in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert_maps(
        spark, "string", lambda text: strict_cast(text, "decimal(10,2)"), expected
    )


def test_strict_timestamp_cast_requires_valid_datetime_in_exact_format(spark):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01",
        "2025-01-01T00:00:00",
    ]
    expected = {"2024-02-29 23:59:59": at("2024-02-29 23:59:59")} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, "string", lambda text: strict_cast(text, "timestamp"), expected)


def test_iso_instant_requires_timezone(spark):
    valid = {
        "2026-06-16T19:37:49.976-05:00": at("2026-06-17 00:37:49.976"),
        "2026-06-16T19:37:49.123456789Z": at("2026-06-16 19:37:49.123456"),
        "2026-06-16T19:37+0530": at("2026-06-16 14:07"),
        "2026-06-16T19:37:00+01": at("2026-06-16 18:37"),
        "20260601T120000Z": at("2026-06-01 12:00"),
        "20260601T1230-0100": at("2026-06-01 13:30"),
        "2026-06-01T12:00:00,5Z": at("2026-06-01 12:00:00.5"),
        "2026-06-01T12Z": at("2026-06-01 12:00"),
    }
    invalid = [
        "2026-06-16T19:37:49",
        "2026-02-30T00:00:00Z",
        "2026-06-16",
        "",
        "now",
        None,
    ]
    assert_maps(spark, "string", iso_instant, valid | dict.fromkeys(invalid))


def test_json_fields_are_extracted_only_from_single_valid_object(spark):
    # Synthetic payloads, many of them deliberately malformed.
    valid = {
        b' {"b": 1, "id": "\\u00e9"}\n': "é",
        b'{"id": "first", "id": "last"}': "last",
        b'{"id": "first", "id": null}': None,
        b'{"id": 12}': "12",
        b'{"id":{"a":[true]}}': '{"a":[true]}',
        b'{"ID": "x", "inner": {"id": "y"}}': None,
        b'{"id": "x", "_seal": "z"}': "x",
        b'{"id": 1.50}': "1.50",
        b'{"id": 12345678901234567890.123 }': "12345678901234567890.123",
        b'{"a": "\\" 2,", "id": [-0, 1E5,{"b":0.10}]}': '[-0,1E5,{"b":0.10}]',
        b'{"id": "1.50, 2]"}': "1.50, 2]",
        b'{"long": [' + b'1,"a\\n",' * 50_000 + b'2], "id": "x"}': "x",
    }
    invalid = [
        b'{"id":"x"',
        b'{"id":"x"} {}',
        b'{"id":"x"},{}',
        b'{"id":"x"}]}',
        b'[{"id":"x"}]',
    ]
    invalid += [
        b"{'id':'x'}",
        b'{"id":"x","n":NaN}',
        b'{"id":"x",}',
        b'{"id":"\xff"}',
        b"",
        None,
    ]
    invalid += [
        b'{"id":"x"}],"z":[1',
        b'{"id":"x"}],"closed":true}',
        b'{"id":"x"},{"_seal":"z"}]',
    ]
    invalid += [b'{"id":"x","n":01}', b'{"id":"x",1:2}', b'{"id":1.}', b"12", b"null"]
    expected = valid | dict.fromkeys(invalid)
    payloads = make_df(spark, "payload binary", zip(expected))
    assert (
        dict(rows(with_json_fields(payloads, "payload", ["id"]), "payload", "id"))
        == expected
    )
