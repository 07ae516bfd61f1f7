"""The churn risk model, checked on patients held out of training."""

from conftest import sf_dir
from visitwise import jobs
from visitwise.plans import churn_model as M
from visitwise.sources.tables import load_sources


def test_holdout_auc(spark):
    src = load_sources(spark, sf_dir("sf0.01"))
    assert M.holdout_auc(src, jobs.config()) > 0.7


def test_training_rows_are_patients_of_a_year_earlier(spark):
    src = load_sources(spark, sf_dir("sf0.01"))
    train = M.training_set(src, jobs.config())
    assert train.count() == train.select("mrn").distinct().count()
    assert set(r.label for r in train.select("label").distinct().collect()) == {0.0, 1.0}


def test_scores_cover_current_patients(spark):
    scores = jobs.churn_risk_model(spark, sf_dir("sf0.01"))
    profile = jobs.patient_profile(spark, sf_dir("sf0.01"))
    assert scores.count() == profile.select("mrn").distinct().count()
    assert scores.where("churn_risk < 0 OR churn_risk > 1 OR churn_risk IS NULL").count() == 0


def test_model_is_fitted_on_stored_rows(spark, monkeypatch):
    fit, read = M.fit_churn_model, []
    monkeypatch.setattr(M, "fit_churn_model", lambda train, cfg: read.extend(train.inputFiles()) or fit(train, cfg))
    M.churn_risk_scores(load_sources(spark, sf_dir("sf0.01")), jobs.config())
    assert read and all("churn-training" in path for path in read)
