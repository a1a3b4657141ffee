"""The model stage of a monthly run: design matrices, the lead-quality model, Stage A
candidate validation and selection, and the final scored lead table.

Fits are per month (a model describes one month's leads). The logistic models and the boosted
trees of all months, and in the cross-validation of all folds, are fitted side by side. A single
tree of a whole month and the quality model are distributed ``pyspark.ml`` jobs over that month's
rows, which the month-partitioned cleaned table prunes at the scan. Independent fits are submitted from a small thread pool so the cluster is not left
idle between the many small jobs of one fit. Results that later jobs reuse are written to
the run's work folder, which also cuts their lineage.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.operators import boosting, descriptive, logistic, matrix, scoring, validation
from leadfunnel.spec import MONTHS

ID_COLUMNS = ("month", "file_id", "sheet_row", "lead_id")
# Carried along with the scores, so that whoever reads them needs no join with the leads.
LEAD_COLUMNS = ("branch", "source", "rm_name", "rm_code", "lead_stage", "registered", "completed_docs", "talk_time", "auto_dials", "manual_dials")
FIT_THREADS = 8
# Stage A models learn from about this many rows of a month at most; all rows are scored.
MAX_FIT_ROWS = 500_000
# Rows per partition of a persisted month matrix. Fits run many small jobs over it, so
# a small month stays in one partition and a large one spreads over many.
ROWS_PER_PARTITION = 100_000
# Rows per hash bucket when dealing folds: buckets grow with the data so each ranking
# window stays small.
ROWS_PER_FOLD_BUCKET = 50_000


class ModelStage:
    """Lazily fitted models and scored tables of one :class:`~leadfunnel.plans.run.LeadRun`."""

    def __init__(self, run, boosting_trees: int = 100, fit_threads: int = FIT_THREADS, max_fit_rows: int = MAX_FIT_ROWS):
        self.run = run
        self.spec = run.spec
        self.boosting_trees = boosting_trees
        self.fit_threads = fit_threads
        self.max_fit_rows = max_fit_rows
        self._designs: dict[str, matrix.DesignMatrix] = {}
        self._matrices: dict[str, DataFrame] = {}

    # ---- design matrices -------------------------------------------------

    @cached_property
    def vocab(self) -> dict[str, dict[str, list[str]]]:
        return matrix.vocabularies(self.run.leads, self.spec)

    @property
    def months(self) -> list[str]:
        return sorted(self.vocab)

    @cached_property
    def month_rows(self) -> dict[str, int]:
        rows = self.run.leads.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()
        return {r["month"]: r["n"] for r in rows}

    @property
    def fold_buckets(self) -> int:
        """Hash buckets for fold dealing; more keep each ranking window small, the folds stay the same."""
        total = sum(self.month_rows.values())
        return max(validation.FOLD_BUCKETS, -(-total // ROWS_PER_FOLD_BUCKET))

    def design(self, month: str) -> matrix.DesignMatrix:
        if month not in self._designs:
            self._designs[month] = matrix.build_design(self.month_leads(month), self.vocab[month], self.spec)
        return self._designs[month]

    def month_leads(self, month: str) -> DataFrame:
        return matrix.numeric_inputs(self.run.leads.filter(F.col("month") == month), self.spec)

    def matrix(self, month: str) -> DataFrame:
        """Id columns, label, fold and feature vector of a month, persisted for the fits."""
        if month not in self._matrices:
            leads = self.month_leads(month).withColumn("label", F.col("completed_docs").cast("int"))
            folded = validation.stratified_folds(leads, "label", self.spec.cv_folds, self.spec.seed, buckets=self.fold_buckets)
            m = self.design(month).transform(folded).select(*ID_COLUMNS, *LEAD_COLUMNS, "label", "fold", "features")
            parts = max(1, -(-self.month_rows.get(month, 0) // ROWS_PER_PARTITION))
            self._matrices[month] = m.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
        return self._matrices[month]

    def release(self) -> None:
        """Drop the persisted month matrices; the model outputs later jobs read are written."""
        for m in self._matrices.values():
            m.unpersist()
        self._matrices.clear()

    def _parallel(self, tasks):
        with ThreadPoolExecutor(max_workers=self.fit_threads) as pool:
            return list(pool.map(lambda t: t(), tasks))

    # ---- lead quality ------------------------------------------------------

    QUALITY_COLUMNS = (*ID_COLUMNS, "lead_quality_score")
    COEFFICIENT_SCHEMA = "month string, feature string, coefficient double"

    @cached_property
    def _quality(self) -> tuple[DataFrame, DataFrame]:
        """(scores, coefficients), reused when an earlier run over the same inputs stored them."""
        scores, coefs = self.run.stored("quality_scores"), self.run.stored("quality_coefficients")
        if scores is not None and coefs is not None:
            return scores.select(*self.QUALITY_COLUMNS), coefs.select("month", "feature", "coefficient")

        def fit(month):
            def task():
                m = self.matrix(month)
                try:
                    scaler, model = scoring.fit_quality_model(m)
                except scoring.OneClassLabelError:
                    # Without both classes nothing tells the month's leads apart.
                    return m.select(*ID_COLUMNS, F.lit(None).cast("double").alias("lead_quality_score")), []
                names = self.design(month).feature_names
                coef = [(month, n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
                return scoring.quality_scores(m, scaler, model).select(*self.QUALITY_COLUMNS), coef

            return task

        results = self._parallel([fit(m) for m in self.months])
        rows = [r for _, coef in results for r in coef]
        coefs = self.run.spark.createDataFrame(rows, self.COEFFICIENT_SCHEMA)
        coefs = self.run.materialize(coefs, "quality_coefficients")
        scores = self.run.materialize(_union([part for part, _ in results]), "quality_scores")
        return scores, coefs

    @property
    def quality_scores(self) -> DataFrame:
        """Per lead row: lead_quality_score in [0, 100] from the month's balanced model."""
        return self._quality[0]

    @property
    def quality_weights(self) -> DataFrame:
        """Standardised coefficients of each month's quality model with direction, share and rank."""
        return scoring.quality_weights(self._quality[1])

    # ---- Stage A validation ------------------------------------------------

    @cached_property
    def folds(self) -> DataFrame:
        leads = self.run.leads.withColumn("label", F.col("completed_docs").cast("int"))
        return validation.stratified_folds(leads, "label", self.spec.cv_folds, self.spec.seed, buckets=self.fold_buckets).select(
            "month", "file_id", "sheet_row", "label", "fold"
        )

    OOF_COLUMNS = ("month", "file_id", "sheet_row", "model", "label", "p")

    def training_rows(self, month: str, fold: int | None = None) -> tuple[DataFrame, int]:
        """Rows to fit on (those outside ``fold``) and about how many: at most ``max_fit_rows``.

        Beyond the bound a hash of the row key picks an even sample. It limits only the rows a
        model learns from; every lead is scored.
        """
        rows, count = self._learned_rows(month, fold is not None)
        return (rows if fold is None else rows.filter(F.col("fold") != fold)), count

    def _learned_rows(self, month: str, by_fold: bool) -> tuple[DataFrame, int]:
        """A month's rows that some model learns from, and about how many one model does."""
        rows, count = self.matrix(month), self.month_rows[month]
        if by_fold:
            count -= count // self.spec.cv_folds
        if count > self.max_fit_rows:
            share = F.pmod(F.xxhash64(F.lit("fit"), "file_id", "sheet_row"), F.lit(1 << 20))
            rows, count = rows.filter(share < int((1 << 20) * self.max_fit_rows / count)), self.max_fit_rows
            # A fit passes over its rows many times: they take as few tasks as a month of their size.
            rows = rows.coalesce(-(-count // ROWS_PER_PARTITION) + 1)
        return rows, count

    def boosted(self, months: list[str], by_fold: bool = False) -> dict[boosting.Key, boosting.BoostedTrees]:
        """Boosted trees of each month or, with ``by_fold``, one for every fold left out of it."""
        if not months:
            return {}
        rows = _union([self._learned_rows(month, by_fold)[0] for month in months])
        return boosting.fit_boosted_trees(rows, folds=self.spec.cv_folds if by_fold else None, trees=self.boosting_trees)

    def regressed(self, months: list[str], by_fold: bool = False) -> dict[boosting.Key, np.ndarray]:
        """Logistic coefficients of each month or, with ``by_fold``, for every fold left out of it."""
        if not months:
            return {}
        rows = _union([self._learned_rows(month, by_fold)[0] for month in months])
        return logistic.fit_logistic(rows, folds=self.spec.cv_folds if by_fold else None)

    @cached_property
    def out_of_fold(self) -> DataFrame:
        """Each lead row's probability from each candidate fitted without its fold."""
        stored = self.run.stored("oof_scores")
        if stored is not None:
            return stored.select(*self.OOF_COLUMNS)

        def scored(name, p):
            rows = _union([self.matrix(month) for month in self.months])
            return rows.select("month", "file_id", "sheet_row", F.lit(name).alias("model"), "label", p.alias("p"))

        def boost():
            models = self.boosted(self.months, by_fold=True)
            return scored("boosting", boosting.boosted_probability(models, F.col("month"), F.col("fold")))

        def regress():
            models = self.regressed(self.months, by_fold=True)
            return scored("logistic", logistic.logistic_probability(models, F.col("month"), F.col("fold")))

        def grow():
            rows = _union([self._learned_rows(month, by_fold=True)[0] for month in self.months])
            models = boosting.fit_share_trees(rows, folds=self.spec.cv_folds)
            return scored("tree", boosting.boosted_probability(models, F.col("month"), F.col("fold")))

        return self.run.materialize(_union(self._parallel([boost, regress, grow])), "oof_scores")

    @cached_property
    def comparison(self) -> DataFrame:
        return validation.compare_models(self.out_of_fold)

    @cached_property
    def selection(self) -> DataFrame:
        return validation.select_model(self.comparison, scoring.CANDIDATES, self.spec.auc_margin)

    # ---- final scores --------------------------------------------------------

    SCORE_COLUMNS = (*ID_COLUMNS, "p_complete_docs", "p_register", "risk_category")
    EXPLANATION_SCHEMA = (
        "month string, model string, kind string, position int, feature string, value double, odds_ratio double, rule string"
    )

    @cached_property
    def stage_b(self) -> DataFrame:
        return descriptive.stage_b_rate(self.run.leads, self.spec.wilson_z)

    @cached_property
    def _final(self) -> tuple[DataFrame, DataFrame]:
        """(scored leads, explanation rows) of the chosen model refitted per month."""
        scores, expl = self.run.stored("lead_scores"), self.run.stored("model_explanation")
        if scores is not None and expl is not None:
            cols = [f.split(" ")[0] for f in self.EXPLANATION_SCHEMA.split(", ")]
            return scores.select(*self.SCORE_COLUMNS, *LEAD_COLUMNS), expl.select(*cols)
        chosen = {r["month"]: r["chosen"] for r in self.selection.collect()}
        names = {month: chosen.get(month, scoring.CANDIDATES[0]) for month in self.months}
        boosted = self.boosted([month for month, name in names.items() if name == "boosting"])
        regressed = self.regressed([month for month, name in names.items() if name == "logistic"])

        def fit(month):
            def task():
                m = self.matrix(month)
                name = names[month]
                if name == "logistic":
                    model = regressed[month, None]
                    scored = m.withColumn("p", logistic.logistic_probability({(month, None): model}, F.col("month")))
                elif name == "boosting":
                    model = boosted[month, None]
                    scored = m.withColumn("p", boosting.boosted_probability({(month, None): model}, F.col("month")))
                else:
                    train, n_train = self.training_rows(month)
                    model = scoring.candidate_estimator(name, n_train, self.spec).fit(train)
                    scored = scoring.positive_probability(model.transform(m))
                rows = explain_model(month, name, model, self.design(month).feature_names)
                return scored.select(*ID_COLUMNS, *LEAD_COLUMNS, "p"), rows

            return task

        results = self._parallel([fit(m) for m in self.months])
        stage_a = _union([part for part, _ in results])
        scored = scoring.attach_stage_b(stage_a, self.stage_b, self.spec)
        expl = self.run.spark.createDataFrame([r for _, rows in results for r in rows], self.EXPLANATION_SCHEMA)
        expl = self.run.materialize(expl, "model_explanation")
        return self.run.materialize(scored.select(*self.SCORE_COLUMNS, *LEAD_COLUMNS), "lead_scores"), expl

    @property
    def lead_scores(self) -> DataFrame:
        """Chosen Stage A model refitted on the whole month, times the Stage B rate."""
        return self._final[0].select(*self.SCORE_COLUMNS)

    @property
    def scored_leads(self) -> DataFrame:
        """The scores with what is needed to sum them up by branch, source or RM."""
        return self._final[0]

    # ---- test on the next month ----------------------------------------------

    NEXT_MONTH_SCHEMA = "month string, model string, train_month string, label int, registered int, p double"

    @cached_property
    def next_month(self) -> DataFrame:
        """Metrics of every candidate, fitted on one month and tested on the next loaded one."""
        columns = [field.split(" ")[0] for field in self.NEXT_MONTH_SCHEMA.split(", ")]
        scores = self.run.stored("next_month_scores")
        if scores is None:

            def tested(train, month, name, probability):
                leads = matrix.with_known_levels(self.month_leads(month), self.vocab[train], self.spec)
                scored = probability(self.design(train).transform(leads))
                return scored.withColumns({"model": F.lit(name), "train_month": F.lit(train), "label": F.col("completed_docs")}).select(*columns)

            def test(train, month, name):
                def task():
                    rows, count = self.training_rows(train)
                    model = scoring.candidate_estimator(name, count, self.spec).fit(rows)
                    return tested(train, month, name, lambda leads: scoring.positive_probability(model.transform(leads)))

                return task

            order = sorted(self.months, key=lambda month: (MONTHS.index(month) if month in MONTHS else -1, month))
            pairs = list(pairwise(order))
            trained = [train for train, _ in pairs]
            together = {
                "boosting": (boosting.boosted_probability, self.boosted(trained)),
                "logistic": (logistic.logistic_probability, self.regressed(trained)),
            }
            done = [
                tested(train, month, name, lambda leads, own=train, by=by, models=models: leads.withColumn("p", by(models, F.lit(own))))
                for train, month in pairs
                for name, (by, models) in together.items()
            ]
            tasks = [test(train, month, name) for train, month in pairs for name in scoring.CANDIDATES if name not in together]
            none = self.run.spark.createDataFrame([], self.NEXT_MONTH_SCHEMA)
            scores = self.run.materialize(_union([*done, *self._parallel(tasks)] or [none]), "next_month_scores")
        return validation.next_month_metrics(scores.select(*columns), self.stage_b)

    def explanation(self) -> DataFrame:
        """Odds ratios for a logistic winner, rules for a tree, importances for boosting."""
        return self._final[1]


def explain_model(month: str, name: str, model, names: list[str]) -> list[tuple]:
    """Rows explaining one fitted Stage A model (sized by its feature count, not the data)."""
    rows = []
    if name == "logistic":
        coefs = model[:-1]
        order = sorted(range(len(coefs)), key=lambda i: (-abs(coefs[i]), names[i]))
        for pos, i in enumerate(order, 1):
            c = float(coefs[i])
            rows.append((month, name, "odds_ratio", pos, names[i], round(c, 3), round(_exp(c), 3), None))
    elif name == "tree":
        text = model.toDebugString
        for i, n in sorted(enumerate(names), key=lambda t: -t[0]):
            text = text.replace(f"feature {i} ", f"{n} ")
        for pos, line in enumerate(text.splitlines()[1:], 1):
            rows.append((month, name, "rule", pos, None, None, None, line.rstrip()))
    else:
        imp = model.importances
        order = sorted(range(len(imp)), key=lambda i: (-imp[i], names[i]))
        for pos, i in enumerate(order, 1):
            rows.append((month, name, "importance", pos, names[i], float(imp[i]), None, None))
    return rows


def _exp(x: float) -> float:
    try:
        return math.exp(x)
    except OverflowError:
        return float("inf")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
