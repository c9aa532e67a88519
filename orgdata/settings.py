"""Organisation-specific and per-run configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

# Message templates keyed by audit rule number. Placeholders are filled in from the finding.
DEFAULT_MESSAGES = {
    1: "Personen har ikke et aktivt Engagement",
    2: "Det primære Engagement er ikke af typen {required_type}",
    3: "Ansættelse ændres om {days_left} dage. Skal vi registrere en anden leder på enheden?",
    4: "Udgået enhed. Lederregistrering bør fjernes!",
    5: "Personen også leder af forældreenheden. Lederrolle bør fjernes fra denne enhed.",
    6: "Ledertype er tom eller har forkert værdi",
    7: "Lederniveau er ikke udfyldt",
    8: "Stillingskode: {class_code} {class_title} - men ingen lederrolle",
    9: "Flere ledere på samme enhed",
}


@dataclass(frozen=True)
class Settings:
    """Configuration for an organisation's data labels and the run timestamp.

    The defaults describe the demo municipality. A naive ``run_time`` is treated as UTC.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    horizon_days: int = 21

    # Unit trees are identified by path prefix.
    admin_prefix: str = "Demo Kommune"
    committee_prefix: str = "MED-organisation"
    retired_prefix: str = "Udgåed"
    root_unit_id: str = "0a9a0000-0000-4000-8000-000000000001"
    levels_without_committee: tuple[str, ...] = ("Afdelings-niveau", "NY1-niveau")

    # Titles of engagement types, manager levels (highest first), jobs and address types.
    monthly_type: str = "Medarbejder (månedsløn)"
    hourly_type: str = "Medarbejder (timeløn)"
    ranked_levels: tuple[str, ...] = ("Direktør", "Chef", "Leder")
    managerial_titles: tuple[str, ...] = ("Direktør", "Chef", "Leder")
    mobile_title: str = "Mobiltelefon"

    # IDs in the classes table.
    staff_responsibility_id: str = "c1a55000-0000-4000-8000-000000000101"
    manager_type_id: str = "c1a55000-0000-4000-8000-000000000201"
    email_type_id: str = "c1a55000-0000-4000-8000-000000000301"
    phone_type_id: str = "c1a55000-0000-4000-8000-000000000302"
    internal_visibility_id: str = "c1a55000-0000-4000-8000-000000000401"
    public_visibility_id: str = "c1a55000-0000-4000-8000-000000000402"

    # Host of the web application that reports link to, and the domain of work email addresses.
    host: str = "org.example.org"
    mail_domain: str = "example.org"

    # Headers for the audit report's five columns, and message overrides keyed by rule number.
    report_headers: tuple[str, ...] = (
        "Navn",
        "Leder for enheden",
        "Tj.nr",
        "Slutdato",
        "Problem/årsag",
    )
    messages: Mapping[int, str] = field(default_factory=dict)

    # The managed subtree of the account directory.
    root_dn: str = "OU=Org,DC=example,DC=org"
    inactive_dn: str = "OU=Inaktive,OU=Org,DC=example,DC=org"
    spared_pattern: str = "OU=DI,"

    def __post_init__(self) -> None:
        if len(self.report_headers) != 5:
            raise ValueError("the report has five columns and needs five headers")
        if unknown_rules := self.messages.keys() - DEFAULT_MESSAGES.keys():
            raise ValueError(
                f"there are no rules with the numbers {sorted(unknown_rules)}"
            )
        object.__setattr__(self, "run_time", as_utc(self.run_time))
        object.__setattr__(self, "messages", {**DEFAULT_MESSAGES, **self.messages})

    @property
    def run_date(self) -> date:
        return self.run_time.date()

    @property
    def paid_types(self) -> tuple[str, str]:
        return self.monthly_type, self.hourly_type


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as already in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


# Settings for the demo municipality, with the run time fixed at its snapshot timestamp.
DEMO = Settings(run_time=datetime(2024, 1, 15, 8))
