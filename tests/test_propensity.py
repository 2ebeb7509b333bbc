"""The click model against the objective that it minimises."""

import numpy as np
import pytest

from inkpulse.operators import propensity

COLUMNS = "clicked int, cosine double, log_history double, entropy double, hour double, popularity double, desk_onehot array<double>"


@pytest.fixture(scope="module")
def clicks():
    """600 made-up events: one in five clicked, likelier with a high cosine; `entropy` never varies."""
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(600):
        cosine, desk = float(rng.normal()), int(rng.integers(3))
        clicked = int(rng.random() < 1 / (1 + np.exp(2 - cosine - 0.5 * desk)))
        rest = float(rng.random()), 1.0, float(rng.integers(24)), float(rng.random())
        rows.append((clicked, cosine, *rest, [float(desk == d) for d in (0, 1)]))
    return rows


def test_no_other_coefficients_fit_better(spark, clicks):
    model = propensity.fit_click_logistic(spark.createDataFrame(clicks, COLUMNS), ["food", "news"], c=0.5)
    table = {r.feature: r for r in model.coefficients.collect()}
    names = ["cosine", "log_history", "entropy", "hour", "popularity", "desk=food", "desk=news"]
    assert table.keys() == {*names, "intercept"}
    x = np.array([[*r[1:6], *r[6]] for r in clicks])
    y = np.array([r[0] for r in clicks])
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    np.testing.assert_allclose([(table[n]["mean"], table[n].scale) for n in names], np.c_[x.mean(axis=0), scale])
    x = np.c_[(x - x.mean(axis=0)) / scale, np.ones(len(x))]
    theta = np.array([table[n].coefficient for n in [*names, "intercept"]])
    weight = len(y) / 2 / np.where(y == 1, y.sum(), (1 - y).sum())
    chance = 1 / (1 + np.exp(-x @ theta))
    slope = 0.5 * x.T @ (weight * (chance - y)) + np.append(theta[:-1], 0)
    np.testing.assert_allclose(slope, 0, atol=1e-6)
    scored = spark.createDataFrame(clicks, COLUMNS).select(model.propensity().alias("p")).collect()
    np.testing.assert_allclose([r.p for r in scored], chance, atol=1e-9)


def test_one_class_alone_is_an_error(spark, clicks):
    with pytest.raises(propensity.SingleClassError):
        propensity.fit_click_logistic(spark.createDataFrame([r for r in clicks if r[0]], COLUMNS), ["food", "news"])
