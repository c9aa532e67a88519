"""Fixtures that generate a synthetic organisation with long IDs and measure shuffle size."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from random import Random
from threading import Event

import pytest

from orgdata.settings import DEMO
from tests.support import (
    make_change,
    job,
    role,
    unit,
    with_staff_responsibility,
    write_tables,
)


@pytest.fixture
def shuffled_kb(spark, set_conf):
    """Provide a function that runs a query without auto-broadcast and returns (result, shuffle kB)."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    set_conf({"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"})
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder.getPath()) for folder in disk_block_manager.localDirs()]

    def get_shuffle_file_sizes():
        file_sizes = {}
        for path in (
            path for folder in local_dirs for path in folder.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return file_sizes

    def poll_shuffle_files(stop_event):
        """Poll shuffle file sizes, since garbage collection can delete the files at any time."""
        observed_sizes = {}
        while not stop_event.wait(0.05):
            observed_sizes |= get_shuffle_file_sizes()
        return observed_sizes | get_shuffle_file_sizes()

    def measure_shuffle(query_fn):
        existing_files = get_shuffle_file_sizes()
        stop_event = Event()
        with ThreadPoolExecutor(1) as pool:
            poll_future = pool.submit(poll_shuffle_files, stop_event)
            try:
                df = query_fn()
                result = df.toArrow()
            finally:
                stop_event.set()
        new_sizes = [
            size
            for path, size in poll_future.result().items()
            if path not in existing_files
        ]
        return result, sum(new_sizes) // 1000

    return measure_shuffle


@pytest.fixture(scope="session")
def staff_dir(tmp_path_factory):
    """Write a dataset of 5,000 persons with two jobs each, 50 units and a change feed for 30 jobs."""
    rng = Random(3)
    unit_ids, person_ids = (
        [rng.randbytes(18).hex() for _ in range(count)] for count in (50, 5000)
    )
    jobs = [
        job(rng.randbytes(18).hex(), person_id, rng.choice(unit_ids))
        for person_id in person_ids * 2
    ]
    changes = [("delete", record) for record in jobs[:10]]
    changes += [
        ("update", record | {"person_id": person_ids[99]}) for record in jobs[5005:5015]
    ]
    changes += [
        ("insert", job(f"new{i}", person_ids[i], unit_ids[1])) for i in range(10)
    ]
    contact_types = [{"type_id": DEMO.email_type_id}, {"type_title": DEMO.mobile_title}]
    tables = {
        "units": [
            unit(unit_ids[0]),
            *[unit(unit_id, unit_ids[0]) for unit_id in unit_ids[1:]],
        ],
        "unit_links": [{"unit_a": unit_ids[0], "unit_b": "committee"}],
        "persons": [
            {"person_id": person_id, "first_name": person_id[:5]}
            for person_id in person_ids
        ],
        "engagements": jobs,
        "addresses": [
            {"person_id": person_id, "value": rng.randbytes(10).hex(), **contact_type}
            for person_id in person_ids + person_ids[:20]
            for contact_type in contact_types
        ],
        "engagement_changes": [
            make_change(i, operation, 1, record)
            for i, (operation, record) in enumerate(changes)
        ],
        **with_staff_responsibility(role("r", person_ids[0], unit_ids[0])),
    }
    return write_tables(tmp_path_factory.mktemp("staff"), tables)
