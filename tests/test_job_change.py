"""Job-change probabilities against a Newton fit in NumPy, and folds that can't train a model."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from quarry.plans import candidates as C
from quarry.plans import mexico


def newton_probabilities(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Minimises half the squared norm of the weights plus the summed log-loss; the intercept is free."""
    def features(rows):
        parts = [np.ones(len(rows)), *[rows[c].to_numpy(float) for c in C.CHANGE_NUMBERS]]
        for c in C.CHANGE_TEXTS:
            parts += [(rows[c].astype(object).where(rows[c].notna(), "none").astype(str) == level).to_numpy(float)
                      for level in sorted(set(train[c].astype(object).where(train[c].notna(), "none").astype(str)))]
        return np.column_stack(parts)

    x, y = features(train), train["job_change"].to_numpy(float)
    penalty = np.ones(x.shape[1])
    penalty[0] = 0
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    return 1 / (1 + np.exp(-features(test) @ w))


def test_probabilities_equal_newton_fit(spark, sf001):
    clean = C.candidate_clean(spark, sf001).toPandas()
    got = C.candidate_job_change_model(spark, sf001).toPandas()
    assert len(got) == len(clean) and list(got.columns) == ["student_id", "fold", "job_change", "probability"]
    clean["fold"] = clean["student_id"] % 5
    for fold in range(5):
        own = clean[clean["fold"] == fold]
        expected = np.sort(newton_probabilities(clean[clean["fold"] != fold], own))
        assert np.allclose(np.sort(got.loc[got["fold"] == fold, "probability"]), expected, rtol=0.01)


@pytest.mark.parametrize("answers, expected", [([True, True], 1.0), ([None, None], None)])
def test_folds_without_two_answers(spark, sf001, answers, expected):
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in C.candidate_clean(spark, sf001).schema])
    # Two made-up candidates in different folds.
    rows = [{"student_id": i, "job_change": answer, "training_hours": 3} for i, answer in enumerate(answers)]
    made = C.job_change_probabilities(spark.createDataFrame(rows, schema)).collect()
    assert [row.probability for row in made] == [expected] * 2


def test_odd_candidates_are_all_scored(spark, odd):
    assert C.candidate_job_change_model(spark, odd).count() == C.candidate_clean(spark, odd).count()


def test_strongest_effects_are_the_first_coefficients(spark, sf001):
    every = sorted(mexico.mexico_ridge_coefficients(spark, sf001).collect(), key=lambda r: -abs(r.coefficient))
    top = mexico.mexico_strongest_effects(spark, sf001).collect()
    assert [abs(r.coefficient) for r in top] == pytest.approx([abs(r.coefficient) for r in every[:10]])
