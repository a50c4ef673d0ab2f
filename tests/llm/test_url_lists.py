"""Captures against dated lists. All hosts and lists are made up for the tests."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cohortkit.llm.__main__ import main
from cohortkit.llm.url_forms import normalize_url
from cohortkit.llm.url_lists import ACTIONS, apply_blocklists, build_validity_intervals
from tests.llm.corpora import add_conflicting_columns
from tests.support.compare import to_multiset

ENTRIES_SCHEMA = "list_name string, entry string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(offset):
    return None if offset is None else datetime(2023, 1, 1, 12) + timedelta(offset)


def create_entries_df(spark, rows):
    return spark.createDataFrame(
        [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def create_captures_df(spark, rows):
    timestamped_rows = [(page_id, url, day(offset)) for page_id, url, offset in rows]
    return add_conflicting_columns(
        spark.createDataFrame(timestamped_rows, CAPTURES_SCHEMA)
    )


def is_blocked_reference(entries, url, fetched_at):
    host, *path = url.removeprefix("http://").split("/")
    state = {}
    sorted_entries = sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 10**6)
    )
    for list_name, entry, action, listed_at, expires_at in sorted_entries:
        if listed_at <= fetched_at:
            state[list_name, entry] = (
                action if expires_at is None or fetched_at < expires_at else "remove"
            )
    matches = []
    for (_, entry), action in state.items():
        domain, *prefix = entry.split("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and path[: len(prefix)] == prefix
        ):
            matches.append((domain.count("."), len(prefix), action))
    return bool(matches) and max(matches)[2] == "block"


def test_builds_validity_intervals_from_entries(spark):
    rows = [
        ("l", "A.test", "block", 0, None),
        ("l", "a.test.", "block", 0, None),
        ("l", "https://a.test/", "remove", 10, None),
        ("l", "a.test", "allow", 100, None),
        ("l", "a.test", " Block", 100, 120),
        (None, "a.test/x", "allow", 5, None),
        ("l", None, "block", 0, None),
        ("l", "b.test", None, 0, None),
        ("l", "b.test", "block", None, None),
        ("l", "b.test", "block", 9, 9),
    ]
    assert to_multiset(
        build_validity_intervals(create_entries_df(spark, rows))
    ) == to_multiset(
        [
            ("l", "a.test", "block", day(0), day(10)),
            ("l", "a.test", "block", day(100), day(120)),
            (None, "a.test/x", "allow", day(5), None),
        ]
    )


def test_interval_boundaries_specificity_and_malformed_captures(spark):
    entries = [
        ("spam", "a.test", "block", 10, 20),
        ("appeals", "a.test/docs", "allow", 0, None),
        ("tied", "a.test", "allow", 0, 12),
    ]
    expected = [
        (1, "http://a.test/", 9, False),
        (2, "HTTP://me@WWW.A.test.:80/x?q=/docs#y", 10, True),
        (3, "a.test", 20, False),
        (4, "http://a.test/docs/1", 15, False),
        (5, "http://a.test/docs2", 15, True),
        (6, "http://nota.test/", 15, False),
        (7, None, 15, False),
        (8, "", 15, False),
        (9, "http://a.test/", None, False),
        (10, "http://" + "x." * 3000 + "a.test" + "/y" * 30_000, 15, True),
        (None, "://[ broken", 15, False),
    ]
    captures_df = create_captures_df(spark, [row[:3] for row in expected] * 2)
    result_df = apply_blocklists(captures_df, create_entries_df(spark, entries))
    assert to_multiset(result_df.select("page_id", "blocked")) == to_multiset(
        (row[0], row[3]) for row in expected
    )


def test_matches_normalized_urls_and_requires_listed_query_params(spark, tmp_path):
    blocklist = [
        "a.test/secret",
        "bücher.test",
        "http://b.test/?p=5",
        "c.test/x?b=2&a=%31",
    ]
    expected = {
        "a.test/%73ecret": True,
        "a.test/x/../secret/./y": True,
        "a.test/../%2e%2E/secret": True,
        "%41.test/secret/100%": True,
        "a.test/secret/..": False,
        "a.test/secret%2Fy": False,
        "www.xn--bcher-kva.test/": True,
        "B%C3%9Ccher.test": True,
        "bucher.test": False,
        "b.test?from=mail&p=5#top": True,
        "b.test/": False,
        "b.test/?p=50": False,
        "b.test/other?p=5": False,
        "c.test/x?a=1&c=3&b=2": True,
        "c.test/x?a=1": False,
    }
    captures_df = create_captures_df(
        spark, [(n, url, 1) for n, url in enumerate(expected)]
    )
    captures_df.write.parquet(f"{tmp_path}/pages.parquet")
    entries_df = create_entries_df(
        spark, [("l", entry, "block", 0, None) for entry in blocklist]
    )
    entries_df.write.parquet(f"{tmp_path}/url_lists.parquet")
    main(
        ["judged_captures", "--corpus-dir", str(tmp_path), "--save", f"{tmp_path}/out"],
        spark,
    )
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert dict(result_df.select("url", "blocked").collect()) == expected


def test_idn_labels_match_python_punycode(spark):
    rng = random.Random(2)
    labels = [
        "ü" + "".join(rng.choices("ab-1éüßя日本🙂", k=rng.randrange(40)))
        for _ in range(300)
    ]
    hosts_df = spark.createDataFrame(
        [(label[::-1],) for label in labels], "label string"
    )
    for label, normalized in hosts_df.select(
        "label", normalize_url(F.col("label"))
    ).collect():
        assert normalized.labels == [f"xn--{label.encode('punycode').decode()}"]


def test_random_list_histories_match_reference(shuffling_spark):
    rng = random.Random(4)

    def random_host_and_path():
        return rng.choice(["a.test", "m.a.test", "b.test"]) + rng.choice(
            ["", "/x", "/x/y", "/z"]
        )

    entries = [
        (
            rng.choice("pq"),
            random_host_and_path(),
            rng.choice(ACTIONS),
            listed_at,
            rng.choice([None, listed_at + 25]),
        )
        for listed_at in rng.choices(range(0, 300, 10), k=120)
    ]
    captures = [
        (n, f"http://{random_host_and_path()}", rng.randrange(-10, 330, 5))
        for n in range(500)
    ]
    result_df = apply_blocklists(
        create_captures_df(shuffling_spark, captures),
        create_entries_df(shuffling_spark, entries),
    )
    expected = [
        (n, is_blocked_reference(entries, url, fetched_at))
        for n, url, fetched_at in captures
    ]
    assert to_multiset(result_df.select("page_id", "blocked")) == to_multiset(expected)


def test_handles_empty_entries_or_captures(spark):
    single_capture_df = create_captures_df(spark, [(1, "http://a.test", 0)])
    assert to_multiset(
        apply_blocklists(single_capture_df, create_entries_df(spark, [])).select(
            "blocked"
        )
    ) == to_multiset([[False]])
    single_entry_df = create_entries_df(
        spark, [("l", "a.test", "block", 0, None)]
    ).drop("expires_at")
    assert apply_blocklists(create_captures_df(spark, []), single_entry_df).isEmpty()
