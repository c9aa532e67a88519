"""Generate a small random organisation dataset with the dirtiest data the tables allow.

All data is synthetic, including the deliberately corrupted text. Values are sampled from
small pools so that duplicates, ties, cycles and hot keys are common.
"""

from datetime import date, timedelta
from random import Random

from orgdata.settings import DEMO
from tests.support import job, role, unit, with_staff_responsibility

TEXTS = [
    None,
    "",
    " ",
    "Åse",
    "åse",
    "Aase",
    "Ase ",
    " Ørn",
    "Zoë",
    "Kim (vikar)",
    'Bo "B"; <b>&amp;',
    "to\nlinjer",
    'slut"\r\n"igen',
    "tab\tog\x0bmere",
    "skrå\\streg\\",
    "𠮷岚 --> }]",
]
END_DATES = [
    None,
    "",
    "  ",
    "9999-12-31",
    "9999-12-31",
    "2023-10-07",
    "2024-01-15",
    "2024/01/31",
    "2024-02-05",
    "2024-02-06",
    "2024-02-19",
    "2024-02-30",
    "2024-01",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "2024-01-20T00:00:00",
    "２０２４-01-20",
]
SEGMENTS = [
    "A",
    "a",
    "B, c",
    "B c",
    "Café",
    "Cafe",
    "Straße",
    "É",
    ",",
    "",
    " ",
    "DI",
    "Inaktive",
]


def generate_edge_case_tables(seed):
    rng = Random(seed)
    units = _random_units(rng)
    persons = [_person(rng, f"p{i:02d}") for i in range(60)]

    def random_person_id():
        return _random_skewed_id(rng, [person["person_id"] for person in persons])

    def random_unit_id():
        return _random_skewed_id(rng, [row["unit_id"] for row in units])

    def make_job(engagement_id):
        return _random_job(rng, engagement_id, random_person_id(), random_unit_id())

    roles = [
        _random_role(rng, f"r{i:02d}", random_person_id(), random_unit_id())
        for i in range(50)
    ]
    responsibility_ids = [DEMO.staff_responsibility_id] * 4 + ["other", None]
    tables = {
        "persons": persons,
        "units": units,
        "unit_links": [
            {"unit_a": random_unit_id(), "unit_b": random_unit_id()} for _ in range(50)
        ],
        "engagements": [make_job(f"e{i:03d}") for i in range(150)],
        "manager_roles": roles,
        "manager_responsibilities": [
            {
                "role_id": rng.choice(
                    [row["role_id"] for row in roles] + [None, "unknown"]
                ),
                "class_id": rng.choice(responsibility_ids),
            }
            for _ in range(90)
        ],
        "addresses": [
            _random_address(
                rng, rng.choice([f"p{rng.randrange(62):02d}"] * 20 + [None])
            )
            for _ in range(260)
        ],
        "classes": [
            {"class_id": "k1", "code": "1030", "title": "Leder <&>"},
            {"class_id": "k2", "code": None, "title": "Chef"},
        ],
        "accounts": [_random_account(rng, i) for i in range(120)],
        "directory_objects": _random_directory_objects(rng),
        "engagement_changes": _random_changes(rng, make_job),
        "audit_reports": _random_reports(rng),
        "account_arrivals": [
            {
                "arrival_id": i,
                "arrived_at": DEMO.run_time,
                **_random_account(rng, i % 25),
            }
            for i in range(30)
        ],
    }
    # Random data rarely gives a manager a fully valid job, so add one to exercise the role rules.
    valid_manager_rows = {
        "units": [unit("retired", path="UDGÅEDE enheder")],
        "engagements": [job("sound", "sound")],
        **with_staff_responsibility(
            *[
                role(unit_id, "sound", unit_id)
                for unit_id in ("retired", "deep17", "deep18")
            ]
        ),
    }
    return {
        name: rows + valid_manager_rows.get(name, []) for name, rows in tables.items()
    }


def _random_skewed_id(rng, ids):
    """Sample an ID that is the hot key a third of the time and occasionally null or unknown."""
    return rng.choices([ids[1], rng.choice(ids), None, "unknown"], [10, 17, 2, 1])[0]


def _random_title_variant(rng, title):
    return rng.choice([title, title, title.upper(), title.lower() + "  "])


def _person(rng, person_id):
    return {
        "person_id": person_id,
        "first_name": rng.choice(TEXTS),
        "last_name": rng.choice(["Holm", "holm", "Holme", "Hølm", rng.choice(TEXTS)]),
        "preferred_first": rng.choice(TEXTS[:5]),
        "preferred_last": rng.choice(TEXTS[:5]),
    }


def _random_units(rng):
    parents = {DEMO.root_unit_id: None}
    for i in range(25):
        parents[f"u{i:02d}"] = rng.choice(list(parents))
    parents |= {f"deep{n:02d}": f"deep{n - 1:02d}" if n else "u00" for n in range(20)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 5}" for n in range(5)}
    parents |= {
        "loop": "loop",
        "a-tail": "ring3",
        "lost": "gone",
        "blank": "",
        "below": "lost",
    }
    parents |= {"second-root": None}

    root_names = ["Demo Kommune"] * 6 + ["MED-organisation", "Udgåede enheder"]
    levels = ["NY2-niveau"] * 12 + ["Afdelings-niveau", "NY1-niveau"]
    units = []
    for unit_id, parent_id in parents.items():
        name = rng.choice(TEXTS + SEGMENTS + ["lang " * 80])
        path = f"{_random_title_variant(rng, rng.choice(root_names))}\\{name or ''}"
        level = _random_title_variant(rng, rng.choice(levels))
        if unit_id in (DEMO.root_unit_id, "u00") or unit_id.startswith("deep"):
            name = "Demo Kommune"
            path = "Demo Kommune"
            level = "NY3-niveau"
        elif rng.random() < 0.1:
            path, level = rng.choice([(None, level), (path, None)])
        units.append(
            {"unit_id": unit_id, "parent_id": parent_id, "name": name, "path": path}
            | {"level_title": level}
        )
    return units


def _random_job(rng, engagement_id, person_id, unit_id):
    types = [DEMO.monthly_type] * 5 + [DEMO.hourly_type, "Ekstern", "x' OR '1'='1"]
    return {
        "engagement_id": engagement_id,
        "person_id": person_id,
        "unit_id": unit_id,
        "job_number": rng.choice(["00123"] * 12 + [None, "", " ", 'a"<\x0b\n']),
        "is_primary": rng.choice([True, True, False, False, None]),
        "type_title": rng.choice(
            [_random_title_variant(rng, rng.choice(types))] * 9 + [None]
        ),
        "end_date": rng.choice(END_DATES),
        "job_class_id": rng.choice(["k1", "k2", "k3", "", None]),
        "job_title": rng.choice(
            [_random_title_variant(rng, "Direktør"), "Chef", "Pædagog", None]
        ),
    }


def _random_role(rng, role_id, person_id, unit_id):
    levels = [
        _random_title_variant(rng, title)
        for title in (*DEMO.ranked_levels, "Teamleder")
    ]
    return {
        "role_id": role_id,
        "person_id": person_id,
        "unit_id": unit_id,
        "type_id": rng.choice([DEMO.manager_type_id] * 5 + ["other", None]),
        "level_id": rng.choice(["level"] * 4 + ["", " ", None]),
        "level_title": rng.choice([*levels, "", None]),
    }


def _random_address(rng, person_id):
    email = _random_title_variant(rng, f"user{rng.randrange(40)}@example.org")
    phone_numbers = ["+999 1000", "(+999) 10-00", f"0{rng.randrange(30)}"]
    visibilities = [DEMO.internal_visibility_id, DEMO.public_visibility_id, None]
    return {
        "person_id": person_id,
        "type_id": rng.choice([DEMO.email_type_id, DEMO.phone_type_id, None]),
        "type_title": rng.choice(
            [_random_title_variant(rng, DEMO.mobile_title), "Telefon", None]
        ),
        "visibility_id": rng.choice(visibilities),
        "value": rng.choice(
            [email, email, email, *phone_numbers, rng.choice(TEXTS), None]
        ),
    }


def _random_container_dn(rng):
    names = [
        "A",
        "a",
        "B c",
        "Cafe",
        "Gammel",
        "Tom\\, lukket",
        "Skrå\\\\",
        "DI",
        "Inaktive",
    ]
    out_of_scope_dn = "OU=TestOrg,DC=example,DC=org"
    root_dn = rng.choice([DEMO.root_dn] * 6 + [DEMO.root_dn.upper(), out_of_scope_dn])
    return (
        "".join(f"OU={name}," for name in rng.choices(names, k=rng.randrange(4)))
        + root_dn
    )


def _random_account(rng, index):
    name = rng.choice(
        ["Bo Holm", "bo holm", "Holm\\, Åse", "Slut\\\\", "Ny\nlinje", "Fælde\\"]
    )
    parent_dn = rng.choice(
        [_random_container_dn(rng), DEMO.root_dn, DEMO.inactive_dn.lower()]
    )
    path = "\\".join(rng.choices(SEGMENTS, k=rng.randrange(4)))
    return {
        "account_id": f"a{index:03d}",
        "login": f"User{rng.randrange(50)}",
        "dn": rng.choice(
            [f"CN={name},{parent_dn}"] * 20 + ["CN=alene", "CN=x,", DEMO.root_dn]
        ),
        "enabled": rng.choice([True, False, None]),
        "org_path": rng.choice([path, path, path, "A", "demo kommune ", None]),
    }


def _random_directory_objects(rng):
    class_by_dn = {
        _random_container_dn(rng): _random_title_variant(rng, "organizationalUnit")
        for _ in range(90)
    }
    class_by_dn |= {
        f"CN=Bo Holm,{_random_container_dn(rng)}": "group" for _ in range(8)
    }
    return [
        {
            "dn": dn,
            "object_class": object_class,
            "name": rng.choice(TEXTS),
            "display_name": None,
        }
        for dn, object_class in class_by_dn.items()
    ]


def _random_changes(rng, make_job):
    """Generate change events at or near the half-hour and week boundaries used by the rules."""
    changes = []
    for change_id in rng.sample(range(1000), 240):
        changed_at = DEMO.run_time + timedelta(
            days=rng.choice([0, 1, 7, 8, 14, 27]),
            minutes=30 * rng.choice([0, 1, 2, 4, 5, 31, 32]),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        delay = timedelta(seconds=rng.choice([-2, 0, 0.25, 3600, 3600.001, 500_000]))
        changes.append(
            {
                "change_id": change_id,
                "change_type": rng.choice(
                    ["insert", "delete"] * 3 + ["update", "DELETE"]
                ),
                "changed_at": changed_at,
                "received_at": changed_at + delay,
                **make_job(f"e{rng.choice([100, *rng.sample(range(100, 170), 2)])}"),
            }
        )
    changes += rng.sample(changes, 25)
    rng.shuffle(changes)
    return changes


def _random_reports(rng):
    names = [
        None,
        "",
        "Kim (vikar)",
        "KIM (VIKAR)",
        "Åse",
        "Aase",
        "Zoë",
        "Zoe",
        "Æ",
        "a b",
        "ab",
    ]
    reports = [
        {
            "run_date": date(2024, 1, day),
            "person_link": rng.choice(names),
            "unit_link": rng.choice(TEXTS[:5]),
            "job_number": rng.choice(["00123", "", None]),
            "end_date": rng.choice(END_DATES),
            "reason": rng.choice(TEXTS),
        }
        for day in (2, 3, 4, 7, 8, 12, 15, 16)
        for _ in range(rng.randrange(3, 15))
    ]
    previous_day_rows = [row for row in reports if row["run_date"].day == 8]
    carried_over_rows = [
        row | {"run_date": date(2024, 1, 9)} for row in previous_day_rows[1:]
    ]
    return reports + carried_over_rows + reports[:4]
