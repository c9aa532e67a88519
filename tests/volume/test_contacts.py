"""Check that only persons with multiple phone numbers of one type go through the fan-out joins."""

from orgdata.plans.employees import with_contacts
from orgdata.settings import DEMO
from orgdata.sources.tables import Tables
from tests.support import to_multiset


def test_persons_with_one_phone_number_are_shuffled_once(spark, staff_dir, shuffled_kb):
    tables = Tables.from_folder(spark, staff_dir)
    actual, kb = shuffled_kb(
        lambda: with_contacts(tables.persons, tables.addresses, DEMO)
    )
    mobiles_df = tables.addresses.where("type_title IS NOT NULL")
    assert to_multiset(actual, "person_id", "mobile") == to_multiset(
        mobiles_df, "person_id", "value"
    )
    assert kb < 1300
