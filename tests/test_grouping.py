"""Test feature selection rules on correlation matrices small enough to verify by hand."""

import pytest

from cellfade import (
    FeatureGroup,
    Selection,
    collect_groups,
    group_features,
    relevant_variables,
)
from cellfade.operators.grouping import collinear_clusters
from cellfade.schema import TARGET
from tests.support.compare import assert_rows
from tests.support.rows import NAN, matrix


def lab_matrix(spark, relevance):
    return matrix(
        spark,
        [TARGET, *relevance],
        {(name, TARGET): r for name, r in relevance.items()},
    )


CASES = {
    "the most negative seed comes first": (
        {"a": 0.99, "b": -0.81, "c": -0.9},
        {},
        ["c:c", "b:b", "a:a"],
    ),
    "tied seeds go in column order": (
        {"z": -0.9, "a": -0.9},
        {("a", "z"): 0.95},
        ["z:az"],
    ),
    "the relevance limit itself passes": (
        {"a": -0.8, "b": 0.8, "c": 0.79},
        {},
        ["a:a", "b:b"],
    ),
    "the collinearity limit itself fails": (
        {"a": -0.9, "b": 0, "c": 0},
        {("a", "b"): 0.9, ("a", "c"): -0.91},
        ["a:ac"],
    ),
    "collinearity does not chain": (
        {"a": -0.95, "b": -0.9, "c": -0.85},
        {("a", "b"): 0.95, ("b", "c"): 0.99, ("a", "c"): 0.5},
        ["a:ab", "c:c"],
    ),
    "a member stays with its first seed": (
        {"a": -0.95, "b": -0.9, "c": 0.1},
        {("a", "c"): 0.91, ("b", "c"): 0.99},
        ["a:ac", "b:b"],
    ),
    "missing values pass no limit": (
        {"a": -0.9, "b": NAN, "c": None},
        {("a", "b"): NAN, ("a", "c"): 0.95},
        ["a:ac"],
    ),
    "nothing is relevant": ({"a": 0.1}, {}, []),
}


@pytest.mark.parametrize("relevance, links, expected", CASES.values(), ids=CASES)
def test_grouping(spark, relevance, links, expected):
    field = matrix(spark, [TARGET, *relevance], links | {("a", TARGET): 0.99})
    groups = collect_groups(group_features(field, lab_matrix(spark, relevance)))
    assert [f"{group.seed}:{''.join(group.members)}" for group in groups] == expected


def test_groups_only_variables_present_in_both_matrices(spark):
    lab = lab_matrix(spark, {"lab_only": -0.99, "shared": -0.9})
    field = matrix(
        spark, [TARGET, "shared", "field_only"], {("shared", "field_only"): 0.99}
    )
    assert_rows(group_features(field, lab), [("shared", 1, "shared", -0.9, None)])


def test_relevant_variables_exclude_target(spark):
    lab = lab_matrix(spark, {"a": -0.7, "b": 0.75, "c": 0.69, "d": NAN})
    assert_rows(
        relevant_variables(lab, Selection(corr_lim=0.7)), [("a", -0.7), ("b", 0.75)]
    )


def test_collinear_clusters_are_transitive(spark):
    correlations = {
        ("e", "b"): 0.95,
        ("b", "d"): -0.95,
        ("d", "a"): 0.95,
        ("c", "a"): 0.9,
    }
    expected = [
        ("a", "a", 4, 1),
        ("b", "a", 4, 2),
        ("c", "c", 1, 0),
        ("d", "a", 4, 2),
        ("e", "a", 4, 1),
    ]
    assert_rows(
        collinear_clusters(matrix(spark, list("abcde"), correlations)), expected
    )


def test_feature_group_must_contain_seed():
    with pytest.raises(ValueError, match="seed a"):
        FeatureGroup("a", ("b",))
