"""Grades beyond three, and target shares of many domains that resemble each other; all rows are made up."""

import numpy as np
import pytest

from trialframe.llm import mixing as MX
from trialframe.llm import toxicity as TX
from trialframe.llm.features import Rows


def test_given_grades_keep_their_range():
    rng = np.random.default_rng(2)
    labels = np.arange(600) % 6
    columns = [np.concatenate([rng.integers(0, 50, 5), 100 + np.arange(grade)]) for grade in labels]
    rows = Rows(np.cumsum([0, *map(len, columns)]), np.concatenate(columns).astype(np.uint32), labels)
    assert TX.grade(rows).tolist() == labels.tolist()
    model = TX.fit(rows)
    assert len(model.thresholds) == 5 and (np.diff(model.thresholds) >= 0).all()


def _known(spark, members):
    schema = "doc_id long, tokens long, member array<double>"
    return spark.createDataFrame([(n, 100 + n % 7, member.tolist()) for n, member in enumerate(members)], schema)


def test_shares_of_many_similar_domains_are_met(spark):
    members = np.random.default_rng(4).dirichlet(np.ones(20), 2000)
    shares = np.linspace(1, 1.3, 20) / np.linspace(1, 1.3, 20).sum()
    rows = MX.fit_rates(_known(spark, members), shares).collect()
    totals = sum(np.array(row["member"]) * row["tokens"] * row["rate"] for row in rows)
    assert min(row["rate"] for row in rows) >= 0
    assert np.abs(totals / totals.sum() - shares).max() < 1e-3


def test_shares_that_cannot_be_met_are_an_error(spark):
    same = np.tile([0.5, 0.5], (50, 1))
    with pytest.raises(ValueError, match="off"):
        MX.fit_rates(_known(spark, same), np.array([0.9, 0.1]))
