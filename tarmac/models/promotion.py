"""Model retraining and promotion: a candidate is registered only if it passes the gate and beats the incumbent.

The decision is written to the store's journal before it is applied, and a version is served only once its gate
result is recorded, which is the final step. After a crash at any point, either nothing has changed or the next
run finds the pending decision and finishes applying it. Assumes a single writer per store.
"""

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarmac import files
from tarmac.models import store
from tarmac.models.classifier import NoTrainingRowsError
from tarmac.models.features import FLIGHT_FEATURES, LABEL
from tarmac.models.fitting import OVERALL, fit_model
from tarmac.operators.fingerprint import quick_fingerprint
from tarmac.operators.roc import auroc
from tarmac.sources.journal import Journal
from tarmac.sources.tables import read_table

DECISION_COLUMNS = """incumbent_version bigint, incumbent_auroc double, candidate_auroc double,
    promoted boolean, current_version bigint"""

_DECISIONS = "_decisions"
_CANDIDATES = "_candidates"


class Decision(NamedTuple):
    """The outcome of a promotion run. `current_version` is the version of the winning model.

    An AUROC is None if its model is missing or the test set does not contain both classes.
    """

    incumbent_version: int | None
    incumbent_auroc: float | None
    candidate_auroc: float | None
    promoted: bool
    current_version: int | None


def promote(
    train: DataFrame, test: DataFrame, store_path: str, min_auroc: float
) -> Decision:
    """Fit a candidate and promote it to the store's next version if it reaches `min_auroc` and beats the incumbent.

    The latest version is gated first if it has no gate result. The incumbent is then the served version, or the
    latest if none has passed; an empty store has no incumbent. Unchanged training data reuses the previous candidate
    without refitting, so a rerun cannot promote a model over itself. Without training rows there is no candidate.
    """
    spark = train.sparkSession
    journal = Journal(spark, files.join(store_path, _DECISIONS))
    entry_number = journal.next_number()
    previous = journal.read(entry_number - 1) if entry_number else None
    if previous and any(
        store.gate_result(spark, store_path, gate["version"]) is None
        for gate in previous["gates"]
    ):
        return _apply_decision(spark, store_path, previous)

    fingerprint = list(
        quick_fingerprint(train.select(*FLIGHT_FEATURES.columns, LABEL)).first()
    )
    candidate = (
        previous["candidate"]
        if previous and previous["trained_on"] == fingerprint
        else _fit_candidate(train, store_path)
    )
    entry = {
        "trained_on": fingerprint,
        "candidate": candidate,
        **_make_decision(test, store_path, candidate, min_auroc),
    }
    journal.add(entry_number, entry)
    return _apply_decision(spark, store_path, entry)


def decisions(spark: SparkSession, store_path: str) -> list[Decision]:
    """Return all promotion decisions for this store, oldest first."""
    journal = Journal(spark, files.join(store_path, _DECISIONS))
    return [
        Decision(**journal.read(entry_number)["decision"])
        for entry_number in range(journal.next_number())
    ]


def _fit_candidate(train: DataFrame, store_path: str) -> str | None:
    """Fit a candidate and stage its weights, one per observed category, alongside the store's versions.

    Returns their directory relative to the store, or None if there are no training rows.
    """
    try:
        weights_df = fit_model(train, FLIGHT_FEATURES, tolerance=OVERALL).weights()
    except NoTrainingRowsError:
        return None
    candidate_dir = files.join(_CANDIDATES, uuid.uuid4().hex)
    weights_df.coalesce(1).write.parquet(files.join(store_path, candidate_dir))
    return candidate_dir


def _make_decision(
    test: DataFrame, store_path: str, candidate: str | None, min_auroc: float
) -> dict:
    """Return the promotion decision and the gate results to record when it is applied."""
    spark = test.sparkSession
    latest = store.highest_version(spark, store_path)
    served = store.served_version(spark, store_path)
    next_version = (latest or 0) + 1
    aurocs = _evaluate_aurocs(
        test, store_path, {latest, served} - {None}, candidate, next_version
    )

    def passes_gate(version: int | None) -> bool:
        return aurocs.get(version) is not None and aurocs[version] >= min_auroc

    is_ungated = (
        latest is not None and store.gate_result(spark, store_path, latest) is None
    )
    incumbent = (
        latest if served is None or (is_ungated and passes_gate(latest)) else served
    )
    incumbent_auroc = aurocs.get(incumbent)
    candidate_auroc = aurocs.get(next_version)
    promoted = passes_gate(next_version) and (
        incumbent_auroc is None or candidate_auroc > incumbent_auroc
    )
    gates = [
        {
            "version": version,
            "auroc": aurocs.get(version),
            "status": store.PASSED if passes_gate(version) else store.FAILED,
        }
        for version in [latest] * is_ungated + [next_version] * promoted
    ]
    decision = Decision(
        incumbent,
        incumbent_auroc,
        candidate_auroc,
        promoted,
        next_version if promoted else incumbent,
    )
    return {"decision": decision._asdict(), "gates": gates}


def _evaluate_aurocs(
    test: DataFrame,
    store_path: str,
    versions: set[int],
    candidate: str | None,
    next_version: int,
) -> dict:
    """Evaluate the versions and the candidate together. Return AUROC by version, the candidate under `next_version`."""
    spark, model_dfs = test.sparkSession, []
    if versions:
        model_dfs.append(
            store.read_store(spark, store_path).filter(
                col(store.VERSION).isin(versions)
            )
        )
    if candidate:
        weights_df = read_table(spark, files.join(store_path, candidate))
        model_dfs.append(
            weights_df.select(
                lit(next_version).cast("bigint").alias(store.VERSION), "*"
            )
        )
    if not model_dfs:
        return {}
    scored_df = store.load_all_versions(reduce(DataFrame.unionByName, model_dfs)).score(
        test
    )
    return dict(
        auroc(scored_df, [store.VERSION]).select(store.VERSION, "auroc").collect()
    )


def _apply_decision(spark: SparkSession, store_path: str, entry: dict) -> Decision:
    decision = Decision(**entry["decision"])
    if decision.promoted:
        weights_df = read_table(spark, files.join(store_path, entry["candidate"]))
        store.register(weights_df, store_path, decision.current_version)
    for gate in entry["gates"]:
        store.record_gate(spark, store_path, **gate)
    return decision
