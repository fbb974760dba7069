"""Compare the operators with brute-force implementations, using groups that span many tasks."""

import itertools
import math
import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quaybook.operators import similarity
from quaybook.operators.components import with_components
from quaybook.operators.graphs import page_rank, shortest_paths
from quaybook.operators.intervals import build_timeline, lookup_timeline
from quaybook.operators.joins import join_children, filter_by_keys, skew_join
from quaybook.operators.ordered import (
    asof_join,
    preceding_max,
    quantile,
    running_sums,
    value_distribution,
)
from quaybook.operators.patterns import pattern_join
from quaybook.operators.similarity import find_similar_pairs
from quaybook.operators.sizing import is_broadcastable
from tests.support import make_dataframe, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def skewed(spark, chance):
    rows = [
        (
            chance.choice(["hot", "hot", "hot", None, f"k{i % 40}"]),
            i,
            chance.randint(-50, 50),
        )
        for i in range(900)
    ]
    return make_dataframe(spark, "key string, id long, amount long", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_builtin_join(spark, how):
    left_df = make_dataframe(
        spark, "k long, a string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    right_df = make_dataframe(
        spark, "k int, b string", [(1, "x"), (1, "y"), (3, "z"), (None, "w")]
    )
    assert values(skew_join(left_df, right_df, "k", how)) == values(
        left_df.join(right_df, "k", how)
    )


def test_skew_join_supports_null_safe_keys(spark):
    keys_df = make_dataframe(spark, "k long", [(0,), (None,)])
    assert values(
        skew_join(keys_df, keys_df.filter("k is null"), "k", match_nulls=True), "k"
    ) == [None]


def test_join_children_matches_left_join(spark):
    parents_df = make_dataframe(spark, "k long, p string", [(1, "many"), (2, "none")])
    children_df = make_dataframe(
        spark,
        "k long, c string",
        [(1, "a"), (1, "a"), (1, None), (3, "orphan"), (None, "loose")],
    )
    assert values(join_children(parents_df, children_df, "k"), "k", "p", "c") == values(
        parents_df.join(children_df, "k", "left")
    )


@pytest.mark.parametrize("broadcast_limit", [-1, "1m"])
def test_filter_by_keys_returns_only_matching_rows(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    df = spark.range(-5000, 5000)
    keys_df = make_dataframe(
        spark, "a int, b long", [(-7, None), (-7, 12), (None, 99999)]
    )
    assert values(filter_by_keys(df, "id", keys_df), "id") == [-7, 12]
    assert filter_by_keys(df, "id", df).count() == 10000
    assert values(filter_by_keys(df, "id", keys_df.select("a")), "id") == [-7]
    assert filter_by_keys(df, "id", keys_df.limit(0)).isEmpty()


def test_is_broadcastable_respects_broadcast_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert is_broadcastable(spark.range(50).join(spark.range(50), "id"))
    assert not is_broadcastable(spark.range(10**6).filter("id = 1"))


def test_running_sums_match_window_function(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(F.desc("id"))),
        F.sum("amount").over(window),
    )
    assert values(running_sums(skewed, ["key"], [F.desc("id")], ["amount"])) == values(
        expected_df
    )


def test_preceding_max_carries_across_all_null_partitions(skewed):
    sparse_df = skewed.withColumn(
        "mark", F.when(F.col("id").isin(3, 4, 5, 6, 700), F.col("id"))
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = sparse_df.select("*", F.max("mark").over(preceding_window))
    assert values(preceding_max(sparse_df, ["key"], ["id"], "mark", "last")) == values(
        expected_df
    )


def test_quantiles_are_exact(skewed):
    fractions = [Fraction(1, 4), Fraction(1, 2), Fraction(9, 10)]
    distribution_df = value_distribution(skewed, ["key"], "amount")
    result_df = distribution_df.groupBy("key").agg(
        *(quantile("amount", fraction) for fraction in fractions)
    )
    rows = skewed.collect()
    assert result_df.count() == len({row.key for row in rows})
    for key, *quantiles in result_df.collect():
        amounts = sorted(row.amount for row in rows if row.key == key)
        assert quantiles == [
            amounts[math.ceil(len(amounts) * fraction) - 1] for fraction in fractions
        ]


def test_asof_join(spark, chance):
    times = [None, *range(60)]
    queries = [
        (chance.choice(["a", "a", "b", "c", None]), chance.choice(times), i)
        for i in range(400)
    ]
    history = [
        (key, time, f"{key}{time}")
        for key in ("a", "b", None)
        for time in (None, 10, 11, 40)
    ]

    def get_latest_event(key, time):
        candidates = [
            (t, event)
            for k, t, event in history
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    queries_df = make_dataframe(spark, "k string, t int, id int", queries)
    events_df = make_dataframe(spark, "k string, t int, event string", history)
    assert values(
        asof_join(queries_df, events_df, ["k"], "t", "id"), "id", "event"
    ) == [(i, get_latest_event(k, t)) for k, t, i in queries]


def test_timeline_lookup_returns_first_covering_period(spark, chance):
    def random_timestamp():
        return datetime(2024, 1, 1) + timedelta(hours=12 * chance.randrange(120))

    periods = [
        (chance.choice(["USD", "EUR", None]), random_timestamp(), random_timestamp(), i)
        for i in range(40)
    ]
    periods += [
        ("USD", None, random_timestamp(), 90),
        ("USD", random_timestamp(), None, 91),
    ]
    periods += [("AED", datetime(1900, 1, 1), datetime(1950, 1, 1), 92)]
    periods += [("AED", datetime(2024, 2, 1), datetime.max, 93)]
    bounds = {time for _, *endpoints, _ in periods[:40] for time in endpoints}
    boundary_times = {
        time + timedelta(microseconds=offset)
        for time in bounds
        for offset in (-1, 0, 1)
    }
    times = [
        *boundary_times,
        None,
        datetime(1900, 1, 1),
        datetime(1960, 1, 1),
        datetime(2300, 1, 1),
        datetime.max,
    ]
    points = list(itertools.product(["USD", "EUR", "AED", "usd", None], times))

    def get_effective_period_id(key, time):
        candidates = [
            (start, end, i)
            for k, start, end, i in periods
            if k == key and None not in (key, time, start, end)
        ]
        covering_ids = [i for start, end, i in candidates if start <= time <= end]
        return min(covering_ids, default=None)

    periods_df = make_dataframe(
        spark, "k string, start timestamp_ntz, end timestamp_ntz, id int", periods
    )
    timeline = build_timeline(periods_df, "k", "start", "end", ["id"])
    actual = lookup_timeline(
        make_dataframe(spark, "k string, t timestamp_ntz", points), timeline, "k", "t"
    ).collect()
    assert len(actual) == len(points)
    assert {(row.k, row.t): row.id for row in actual} == {
        point: get_effective_period_id(*point) for point in points
    }


def test_wildcard_patterns(spark):
    single_chars = ["-", "]", "^", "b", "🚢"]
    texts = [
        "FRT",
        "FRT1",
        "FRTX9",
        "frt",
        "FRT ",
        "FRT\n",
        "",
        "C.O",
        "CXO",
        "A\\B",
        "5%",
        "5X",
        *single_chars,
    ]
    expected_matches = {
        "FRT": ["FRT"],
        "FRT%": ["FRT", "FRT1", "FRTX9", "FRT ", "FRT\n"],
        "FRT_": ["FRT1", "FRT ", "FRT\n"],
        "FRTX%": ["FRTX9"],
        "F%[0-9]": ["FRT1", "FRTX9"],
        "FRT[^0-9 ]": ["FRT\n"],
        "%%": texts,
        "": [""],
        "_": single_chars,
        "C.O": ["C.O"],
        "A\\B": ["A\\B"],
        "A[\\]B": ["A\\B"],
        "5[%]": ["5%"],
        "[a-]": ["-"],
        "[-c]": ["-"],
        "[b^]": ["b", "^"],
        "[a&&b]": ["b"],
        "[c-a]": [],
        "[^c-a]": single_chars,
        "[🚀-🛥]": ["🚢"],
        "]": ["]"],
        "[]]": [],
        "[^]": [],
        "[b": [],
        "%[": [],
        None: [],
    }
    texts_df = make_dataframe(
        spark, "text string", [(text,) for text in [*texts, None]]
    )
    result_df = pattern_join(
        texts_df,
        "text",
        make_dataframe(spark, "pattern string", [(p,) for p in expected_matches]),
        "pattern",
    )
    assert values(result_df, "pattern", "text") == sorted(
        (p, text) for p, matches in expected_matches.items() for text in matches
    )


def test_connected_components_with_long_chains_and_skewed_link(spark, chance):
    shuffled_ids = chance.sample(range(1000, 1600), 600)
    groups = [
        list(range(600)),
        shuffled_ids,
        list(range(2000, 2500)),
        [2**62, 2**62 + 1],
        [3000],
        [3001],
    ]
    links = [
        (member, f"{a}-{b}")
        for chain in groups[:2]
        for a, b in itertools.pairwise(chain)
        for member in (a, b)
    ]
    links += [(member, "hot") for member in groups[2] * 2] + [
        (member, "pair") for member in groups[3]
    ]
    links += [(3000, None), (3001, None), (3000, "alone")]
    members_df = make_dataframe(
        spark, "id long", [(member,) for group in groups for member in group]
    )
    labelled_df = with_components(
        members_df,
        "id",
        make_dataframe(spark, "member long, link string", links),
        edges_in_memory=200,
    )
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    assert values(components_df, "ids") == sorted(sorted(group) for group in groups)


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges = [
        ("a", "b", 1),
        ("b", "c", 1),
        ("a", "c", 2),
        ("c", "d", 1),
        ("a", "d", 9),
        ("d", "c", 5),
        ("x", "y", 4),
    ]
    assert values(
        shortest_paths(
            make_dataframe(spark, "source string, target string, length long", edges)
        )
    ) == [
        ("a", "b", 1, 1),
        ("a", "c", 2, 1),
        ("a", "d", 3, 2),
        ("b", "c", 1, 1),
        ("b", "d", 2, 2),
        ("c", "d", 1, 1),
        ("d", "c", 5, 1),
        ("x", "y", 4, 1),
    ]


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges_df = make_dataframe(
        spark, "source long, target long, weight long", [(1, 2, 3), (1, 3, 1)]
    )
    ranks = values(
        page_rank(edges_df, iterations=1, damping=0.6),
        "node",
        "weight_out",
        "weight_in",
        "score",
    )
    base_score = (0.4 + 0.6 * 2 / 3) / 3
    assert ranks == [
        pytest.approx(row)
        for row in [
            (1, 4, 0, base_score),
            (2, 0, 3, base_score + 0.15),
            (3, 0, 1, base_score + 0.05),
        ]
    ]


@pytest.mark.parametrize("crowd", [2, 1000])
def test_similar_pairs_against_brute_force_jaccard(spark, chance, crowd):
    stems = [
        "".join(chance.choices("ABCDEFGHIJKLMNOPÉ株🚢\n", k=chance.randint(25, 60)))
        for _ in range(25)
    ]
    texts = [
        stem + suffix
        for stem in stems
        for suffix in ("", "X", "LTD", "INTERNATIONALHOLDINGS")
    ]
    texts += [f"GLOBALLOGISTICSHOLDINGS{chance.randrange(10**5)}" for _ in range(200)]
    texts += ["COPY"] * 30 + [stems[0]] * 9 + ["AAAA", "AAAAA", "AB", "AB", "", None]
    trigrams = [{text[i : i + 3] for i in range(len(text or "") - 2)} for text in texts]
    pairs = [
        (i, j)
        for i, j in itertools.combinations(range(len(texts)), 2)
        if trigrams[i] and trigrams[j]
    ]
    scored_pairs = {
        (i, j, len(trigrams[i] & trigrams[j]) / len(trigrams[i] | trigrams[j]))
        for i, j in pairs
    }
    expected = {pair for pair in scored_pairs if pair[2] >= 0.8}

    names_df = make_dataframe(spark, "id long, name string", list(enumerate(texts)))
    actual = values(
        find_similar_pairs(names_df, "id", "name", Fraction(4, 5), crowd, tile_size=4)
    )
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    false_negatives = expected - set(actual)
    assert all(texts[i] != texts[j] for i, j, _ in false_negatives)
    assert len(false_negatives) <= 0.05 * sum(
        texts[i] != texts[j] for i, j, _ in expected
    )


def test_shared_suffix_yields_few_candidates_without_missing_pairs(
    spark, chance, monkeypatch
):
    # The company names are synthetic.
    stems = {
        "".join(chance.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=7)) for _ in range(8000)
    }
    names = [f"{stem}INTERNATIONALFREIGHTFORWARDINGSDNBHD" for stem in sorted(stems)]
    original_similar = similarity._similar
    candidate_counts = []
    monkeypatch.setattr(
        similarity,
        "_similar",
        lambda *args: candidate_counts.append(args[0].count())
        or original_similar(*args),
    )
    names_df = make_dataframe(spark, "id long, name string", list(enumerate(names)))
    actual = set(
        values(
            find_similar_pairs(names_df, "id", "name", Fraction(4, 5)), "low", "high"
        )
    )
    assert candidate_counts[0] < 0.01 * math.comb(len(names), 2)

    trigrams = [{name[i : i + 3] for i in range(len(name) - 2)} for name in names]
    sampled_pairs = itertools.combinations(range(0, len(names), 6), 2)
    expected = {
        (i, j)
        for i, j in sampled_pairs
        if 9 * len(trigrams[i] & trigrams[j])
        >= 4 * (len(trigrams[i]) + len(trigrams[j]))
    }
    assert expected and expected <= actual
