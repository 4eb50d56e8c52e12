"""Tests that the models beat naive baselines on held-out tickets and handle limited data."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.learning.segments import (
    NUM_SEGMENTS,
    FEATURE_COLUMNS,
    user_activity_segments,
)
from tallyhouse.learning.text import TextClassifier
from tallyhouse.learning.tickets import classify_ticket_issue, predict_resolution_hours
from tests.results import query_common_tables, rows
from tests.shop import MARCH, MAY, session, make_ticket

NEW = "2024-04-10 10:00"
SECONDS_PER_HOUR = 3_600


def make_ticket_with_message(ticket_id: str, text: str | None, **fields) -> dict:
    """Build a ticket with the given text as its opening user message."""
    return make_ticket(
        ticket_id, messages=[{"sender": "user", "message": text}], **fields
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_beats_majority_class_baseline(spark, sample_data, scale):
    source = str(sample_data / scale)
    baseline_sql = (
        "SELECT mode(issue_type) FROM loaded_tickets WHERE day < '2024-04-01'"
    )
    ((majority_label,),) = query_common_tables(source, baseline_sql)
    predictions = classify_ticket_issue(spark, source).toPandas()
    accuracy = (predictions.issue_type == predictions.predicted_issue_type).mean()
    assert accuracy >= (predictions.issue_type == majority_label).mean() + 0.4


def test_classifier_uses_full_message_without_label_leakage(spark, shop):
    train_tickets = [
        make_ticket_with_message(f"d{n}", "My parcel is late", issue_type="delivery")
        for n in range(12)
    ]
    train_tickets += [
        make_ticket_with_message(f"p{n}", "My КАРТА is late", issue_type="payment")
        for n in range(9)
    ]
    texts = ["so " * 5_000 + "карта!", "карта", "Parcel?", "unheard of", None]
    new_tickets = [
        make_ticket_with_message(f"n{n}", text, created=NEW, issue_type="bug")
        for n, text in enumerate(texts)
    ]
    shop.scan(MAY, support_tickets=train_tickets + new_tickets)
    predictions = rows(
        classify_ticket_issue(spark, shop.path), "ticket_id", "predicted_issue_type"
    )
    assert [label for _, label in predictions] == ["payment"] * 2 + ["delivery"] * 3


@pytest.mark.parametrize("labels, words", [(300, 300), (3, 20_001)])
def test_classifier_retains_all_labels_and_predictive_words(
    spark, configure, labels, words
):
    configure({"hotKeyRows": 500})
    column_exprs = (
        f"concat('about w', id % {words}) AS text",
        f"concat('l', id % {labels}) AS label",
    )
    examples_df = spark.range(5 * words).selectExpr("id", *column_exprs)
    classifier = TextClassifier.fit(
        examples_df.where(f"id >= {words}"), "text", "label"
    )
    predictions_df = classifier.predict(
        examples_df.where(f"id < {words}"), "text", "predicted"
    )
    assert predictions_df.where("predicted = label").count() == words


def test_predicted_hours_beat_global_median_baseline(spark, sample_data):
    source = str(sample_data / "sf0.1")
    train_clause = "FROM loaded_tickets WHERE day < '2024-04-01' AND status = 'closed'"
    ((median,),) = query_common_tables(
        source, f"SELECT median(hours::DOUBLE) {train_clause}"
    )
    closed_tickets = (
        predict_resolution_hours(spark, source).toPandas().dropna(subset="actual_hours")
    )
    actual = closed_tickets.actual_hours.astype(float)
    assert (actual - closed_tickets.predicted_hours).abs().mean() <= 0.7 * (
        actual - median
    ).abs().mean()


def test_predicted_hours_fall_back_to_coarser_groups(spark, shop, configure):
    configure({"hotKeyRows": 1})

    def make_closed_tickets(
        count: int, issue_type: str, created: str, hours: int
    ) -> list[dict]:
        fields = {"issue_type": issue_type, "status": "closed"}
        return [
            make_ticket(f"{issue_type}{n}", created, hours * SECONDS_PER_HOUR, **fields)
            for n in range(count)
        ]

    weekday = "2024-01-10"
    saturday = "2024-01-13"
    new_saturday = "2024-04-13"
    train_tickets = make_closed_tickets(30, "a", weekday, 2) + make_closed_tickets(
        8, "a", saturday, 50
    )
    train_tickets += make_closed_tickets(8, "b", weekday, -5) + make_closed_tickets(
        1, "b", saturday, 9
    )
    train_tickets += make_closed_tickets(1, "c", weekday, 7)
    new_tickets = [
        ticket
        for issue_type in "abcd"
        for ticket in make_closed_tickets(1, issue_type, new_saturday, 1_000)
    ]
    shop.scan(
        MAY,
        support_tickets=[
            *train_tickets,
            *new_tickets,
            make_ticket("open", NEW, issue_type="a"),
        ],
    )
    assert rows(predict_resolution_hours(spark, shop.path).drop("created_at")) == [
        ("a0", 1_000, 50),
        ("b0", 1_000, 0),
        ("c0", 1_000, 2),
        ("d0", 1_000, 2),
        ("open", None, 2),
    ]


@pytest.mark.parametrize("job", [classify_ticket_issue, predict_resolution_hours])
def test_every_new_ticket_is_scored_unless_training_set_is_empty(
    spark, odd_scans, shop, job
):
    new_tickets_sql = (
        "SELECT ticket_id, created_at FROM loaded_tickets WHERE day >= '2024-04-01'"
    )
    scored_keys = [
        row[:2] for row in rows(job(spark, odd_scans)) if row[-1] is not None
    ]
    assert scored_keys == query_common_tables(odd_scans, new_tickets_sql)

    assert rows(job(spark, shop.path)) == []
    shop.scan(MAY, support_tickets=[make_ticket("first", NEW, status="closed")])
    assert [row[-1] for row in rows(job(spark, shop.path))] == [None]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_match_nearest_centroid(spark, sample_data, scale):
    users = user_activity_segments(spark, str(sample_data / scale)).toPandas()
    log_features = np.log1p(users[list(FEATURE_COLUMNS)].to_numpy(float))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(users.segment) == set(range(NUM_SEGMENTS))

    centroids = np.array(
        [scaled_features[users.segment == n].mean(axis=0) for n in range(NUM_SEGMENTS)]
    )
    squared_distances = np.square(scaled_features[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= 0.45 * np.square(scaled_features).sum()
    )


def test_every_user_has_expected_features_and_a_segment(spark, odd_scans):
    features_sql = """
        SELECT user_id, count(*), greatest(sum(seconds) / count(*), 0),
            sum(pages_visited_count) / count(*)
        FROM loaded_sessions GROUP BY user_id
    """
    users_df = user_activity_segments(spark, odd_scans).where("segment BETWEEN 0 AND 3")
    assert rows(users_df, "user_id", *FEATURE_COLUMNS) == query_common_tables(
        odd_scans, features_sql
    )


@pytest.mark.parametrize("seconds", [[], [7], [7] * 6, [7, 7, 7, 900, 900]])
def test_users_with_identical_features_share_a_segment(spark, shop, seconds):
    sessions = [
        session(f"s{n}", seconds=duration, user_id=f"u{n}")
        for n, duration in enumerate(seconds)
    ]
    users_df = user_activity_segments(
        spark, shop.scan(MARCH, user_sessions=sessions).path
    )
    assignments = rows(users_df, "mean_duration_sec", "segment")
    assert len(assignments) == len(seconds)
    assert (
        len(set(assignments))
        == len({segment for _, segment in assignments})
        == len(set(seconds))
    )
