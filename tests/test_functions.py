"""Test column expressions on hand-picked values. The corrupted text is synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, length, lit, to_timestamp

from orgdata.functions import dates, dn, markup, rules, text
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Provide a helper that asserts an expression maps each input string to its expected value."""

    def assert_expression(expression, cases):
        df = make_df(spark, "value string", [(value,) for value in cases])
        assert dict(df.select("value", expression("value")).collect()) == cases

    return assert_expression


def test_only_spaces_are_blank(check):
    check(text.is_blank, {None: True, "": True, "  ": True, "\t": False, " a": False})


def test_rank_ignores_case_and_trailing_spaces(check):
    check(
        lambda title: text.rank_in_list(title, ["Direktør", "Chef"]),
        {"DIREKTØR": "1", "chef ": "2", " Chef": None, "Leder": None, None: None},
    )


def test_full_name_always_includes_separator(check):
    check(
        lambda first: text.full_name(first, lit("Holm")),
        {"Bo": "Bo Holm", None: " Holm"},
    )


def test_end_dates_are_parsed_by_position(check):
    invalid = [
        "",
        "2024-02-30",
        "2024-1-5",
        "2024-01-20T00:00:00",
        "0000-01-01",
        "+024-01-01",
    ]
    valid = {"2024/01/31": date(2024, 1, 31), "9999-12-31": date(9999, 12, 31)}
    check(dates.parse_end_date, dict.fromkeys([None, *invalid]) | valid)


@pytest.mark.parametrize(("hour", "last_day_is_due"), [(8, True), (0, False)])
def test_horizon_compares_midnight_with_run_time(check, hour, last_day_is_due):
    now = lit(datetime(2024, 1, 15, hour, tzinfo=UTC))
    check(
        lambda day: dates.is_due_within(dates.parse_end_date(day), now, 21),
        {
            "2023-10-07": True,
            "2024-02-05": last_day_is_due,
            "2024-02-06": False,
            None: None,
        },
    )


def test_utc_day_before_and_after_epoch(check):
    check(
        lambda timestamp: dates.utc_day(to_timestamp(timestamp)),
        {
            "2024-01-15T23:59:59.999999Z": date(2024, 1, 15),
            "2024-01-16T00:00:00Z": date(2024, 1, 16),
            "1969-12-31T23:59:59Z": date(1969, 12, 31),
        },
    )


def test_sanitize_name_preserves_danish_letters(check):
    check(
        dn.sanitize_name,
        {
            "Café, Straße Ærø É": "Cafe Strasse Ærø e",
            "ẞŸÞÐ": "ssypd",
            "Å, ø": "Å ø",
            None: None,
        },
    )


def test_path_to_dn_drops_empty_segments(check):
    check(
        lambda path: dn.path_to_dn(path, "DC=x"),
        {
            "A\\\\,\\B, c": "OU=B c,OU=A,DC=x",
            "Solo": "OU=Solo,DC=x",
            "\\": None,
            None: None,
        },
    )


def test_parent_dn_honours_escapes(check):
    check(
        dn.parent_dn,
        {
            "CN=Doe\\, J,OU=A,DC=x": "OU=A,DC=x",
            "CN=Slut\\\\,OU=A": "OU=A",
            "CN=a\\\n,OU=\nB": "OU=\nB",
            "CN=x,": "",
            "CN=alone\\": None,
        },
    )


def test_is_descendant_of_requires_unescaped_comma(check):
    check(
        lambda name: dn.is_descendant_of(name, "OU=Org,DC=x"),
        {
            "CN=a,ou=org,dc=X": True,
            "CN=a\\\\,OU=Org,DC=x": True,
            "CN=a\\,OU=Org,DC=x": False,
            "CN=a,OU=TestOrg,DC=x": False,
            "OU=Org,DC=x": False,
        },
    )


def test_ancestor_dns_handles_very_long_names(check):
    check(
        dn.ancestor_dns, {"CN=" + "a\\," * 50_000 + ",OU=A,DC=x": ["OU=A,DC=x", "DC=x"]}
    )


def test_escape_link_preserves_only_link_markup(check):
    anchor = "<a href=https://host/medarbejder/1>"
    check(
        markup.escape_link,
        {
            f"<!--<b>&-->{anchor}<b>&</a>": f"<!--&lt;b&gt;&amp;-->{anchor}&lt;b&gt;&amp;</a>",
            f"{anchor}\\..\\<i></a>": f"{anchor}\\..\\&lt;i&gt;</a>",
            "<script>": "&lt;script&gt;",
            None: None,
        },
    )


def test_null_condition_is_treated_as_false(check):
    def build_conditions(value):
        return {"long": length(value) > 2, "has_a": col(value).contains("a")}

    check(
        lambda value: rules.first_match(build_conditions(value), otherwise="none"),
        {"abc": "long", "a": "has_a", None: "none"},
    )
    check(
        lambda value: rules.all_matches(build_conditions(value)),
        {"abc": ["long", "has_a"], None: []},
    )
