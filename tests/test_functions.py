"""Unit tests for the business rule functions, using hand-computed expected values."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from quadrangle.functions.billing import (
    financial_status,
    paid_flag,
    unpaid_flag,
    valid_amount,
    valid_instalment,
)
from quadrangle.functions.dates import (
    date_stamp,
    epoch_micros,
    parse_date,
    parse_timestamp,
    period_of,
)
from quadrangle.functions.draws import assign_consultant
from quadrangle.functions.numeric import fill_missing, float_ratio, is_finite
from quadrangle.functions.students import course_phase, funding_class, scholarship_class
from quadrangle.functions.text import (
    clean_cpf,
    is_filled,
    key_from_string,
    key_to_string,
    not_blank,
    recode_values,
)
from quadrangle.plans.graduation.candidates import COURSE_NAMES
from tests.support import make_df

INF, NAN = math.inf, math.nan

# Rule name -> (function, input schema, cases). Each case lists the inputs followed by the expected value.
CASES = {
    "float_ratio": (
        float_ratio,
        "a double, b double",
        [
            (1.0, 4.0, 0.25),
            (1.0, 0.0, INF),
            (-1.0, 0.0, -INF),
            (0.0, 0.0, None),
            (None, 0.0, None),
            (NAN, 1.0, None),
        ],
    ),
    "fill_missing": (
        fill_missing,
        "a double",
        [(None, 0.0), (NAN, 0.0), (-2.0, -2.0), (INF, INF)],
    ),
    "is_finite": (
        is_finite,
        "a double",
        [(None, False), (NAN, False), (-INF, False), (0.0, True)],
    ),
    "not_blank": (
        not_blank,
        "a string",
        [("a", True), ("", False), (" ", True), (None, True)],
    ),
    "is_filled": (
        is_filled,
        "a string",
        [("a", True), ("", False), (" ", True), (None, False)],
    ),
    "key_to_string": (key_to_string, "a long", [(101, "101"), (None, None)]),
    "key_from_string": (
        key_from_string,
        "a string",
        [
            ("101", 101),
            ("-1", -1),
            ("0101", None),
            ("101.0", None),
            ("101 ", None),
            ("N/D", None),
        ],
    ),
    "recode_values": (
        lambda text: recode_values(text, COURSE_NAMES),
        "a string",
        [
            ("ENFERMAGEM", " de ENGERMAGEM"),
            ("ENGENHARIA DE COMPUTAÇÃO", "de ENGENHARIA DE COMPUTAÇÃO"),
            ("enfermagem", "enfermagem"),
            (None, None),
        ],
    ),
    "recode_nothing": (
        lambda text: recode_values(text, {}),
        "a string",
        [("ENFERMAGEM", "ENFERMAGEM")],
    ),
    # These CPFs (taxpayer IDs) are synthetic.
    "clean_cpf": (
        clean_cpf,
        "a string",
        [
            ("012.345.678-00", "01234567800"),
            (" 1234567800 ", "01234567800"),
            ("000.000.000-00", None),
            ("123456789012", None),
            ("12\n", None),
            ("١٢", None),
            ("", None),
        ],
    ),
    "valid_instalment": (
        valid_instalment,
        "a string, b string",
        [
            ("NÃO", "CONVMENS", 1),
            ("NÃO", "MENS", 0),
            ("NÃO", None, 0),
            (None, "MENS", 1),
            ("NAO", "MENS", 1),
        ],
    ),
    "paid_flag": (
        paid_flag,
        "a int, b string",
        [
            (1, "Pago até o vencimento", 1),
            (1, "Pago mes", 1),
            (1, "Pago mês", 0),
            (1, None, 0),
            (0, "Isento", 0),
        ],
    ),
    "unpaid_flag": (unpaid_flag, "a int, b int", [(1, 0, 1), (1, 1, 0), (0, 0, 0)]),
    "valid_amount": (
        valid_amount,
        "a int, b double",
        [(1, 5.0, 5.0), (0, INF, 0.0), (1, None, 0.0), (1, NAN, 0.0)],
    ),
    "financial_status": (
        financial_status,
        "a long, b long",
        [(2, 2, "Adimplente"), (0, 2, "Inadimplente")]
        + [(1, 2, "Parcialmente inadimplente"), (0, 0, "Parcialmente inadimplente")],
    ),
    "scholarship_class": (
        scholarship_class,
        "a double",
        [
            (99.9999999, "100%Bolsista"),
            (99.99, "Pagante"),
            (INF, "100%Bolsista"),
            (None, "Pagante"),
        ],
    ),
    "course_phase": (
        course_phase,
        "a long, b int",
        [
            (2, 10, "CALOURO"),
            (3, 10, "VETERANO"),
            (8, 10, "FORMANDO"),
            (10, 10, "FORMANDO"),
            (11, 10, "FORMADO"),
        ]
        + [
            (1, 0, "FORMADO"),
            (-1, 0, "CALOURO"),
            (0, 0, "VETERANO"),
            (None, 10, "VETERANO"),
        ],
    ),
    "funding_class": (
        funding_class,
        "a string, b string",
        [
            ("100%Bolsista", "FIES", "100%BOLSISTA"),
            ("Pagante", "FIES", "FIES"),
            (None, "PEP30", "PEP"),
        ]
        + [
            (None, "pep30", "PAGANTE"),
            (None, "FIES ", "PAGANTE"),
            (None, None, "PAGANTE"),
        ],
    ),
    "parse_date": (
        parse_date,
        "a string",
        [
            ("2020-02-29", date(2020, 2, 29)),
            ("05/03/2020", date(2020, 3, 5)),
            ("2019-02-29", None),
        ]
        + [("2020-2-9", None), ("2020-02-09 ", None), ("01/01/0000", None), ("", None)],
    ),
    "parse_timestamp": (
        parse_timestamp,
        "a string",
        [
            ("2020-03-08 02:30:00", datetime(2020, 3, 8, 2, 30)),
            ("2020-03-08 24:00:00", None),
        ]
        + [
            ("2020-03-08 23:59:60", None),
            ("2020-03-08", None),
            ("2020-03-08 02:30:00Z", None),
        ],
    ),
    "date_stamp": (
        lambda day: date_stamp("copy", day),
        "a date",
        [(date(2020, 7, 1), "copy_2020-07-01")],
    ),
    "epoch_micros": (
        epoch_micros,
        "a timestamp_ntz",
        [
            (datetime(1970, 1, 1, 0, 0, 1, 5), 1_000_005),
            (datetime(2020, 3, 8, 2, 30), 1_583_634_600_000_000),
        ],
    ),
    "period_of": (
        lambda timestamp: period_of(timestamp, timedelta(seconds=10)),
        "a timestamp_ntz",
        [
            (datetime(1970, 1, 1, 0, 0, 19), 10_000_000),
            (datetime(1969, 12, 31, 23, 59, 59), -10_000_000),
        ],
    ),
}


@pytest.mark.parametrize("rule", CASES)
def test_rule_returns_expected_values(spark, rule):
    rule_fn, schema, cases = CASES[rule]
    input_df = make_df(spark, schema, [case[:-1] for case in cases])
    actual = (
        input_df.select(rule_fn(*map(col, input_df.columns)))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert actual == [case[-1] for case in cases]


def test_assign_consultant_is_uniform_and_depends_only_on_seed_and_key(spark):
    def get_assignments(df, seed):
        return dict(df.select("id", assign_consultant(["id"], 3, seed)).collect())

    baseline = get_assignments(spark.range(3000), seed=1)
    assert (
        baseline
        == get_assignments(spark.range(3000).repartition(7), seed=1)
        != get_assignments(spark.range(3000), seed=2)
    )
    counts = Counter(baseline.values())
    assert set(counts) == {1, 2, 3}
    assert all(abs(count - 1000) < 100 for count in counts.values())


def test_assign_consultant_rejects_zero_consultants(spark):
    with pytest.raises(ValueError, match="at least one consultant"):
        assign_consultant(["id"], 0, 1)
