"""Run the product, supplier and country segmentations as a single resumable job."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoal.plans.flows import MAIN_FLOWS, Flow
from shoal.session import run_concurrently, unique_folder_path
from shoal.sources.store import Store
from shoal.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)


def segment_all_flows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    flows: tuple[str, ...] = tuple(MAIN_FLOWS),
) -> DataFrame:
    """Segment products, suppliers and countries into `output/<flow>`, skipping completed flows.

    A flow is complete once its labels and metadata (parameters and counts) are committed, which
    happens atomically. If a flow fails, the run fails, but the other flows stay published. Use a separate
    output for each scheduled run. Returns one row per completed flow and entity.
    """
    if not flows or not set(flows) <= set(MAIN_FLOWS):
        raise ValueError(f"flows must be some of {', '.join(MAIN_FLOWS)}, not {flows}")
    tables = open_tables(spark, source)
    output = output or unique_folder_path(spark, "all_flows")
    selected_flows = [flow for name, flow in MAIN_FLOWS.items() if name in flows]
    for flow in selected_flows:
        flow.check(tables)
    run_concurrently(
        spark,
        *(
            partial(_run_flow_if_incomplete, flow, tables, f"{output}/{flow.name}")
            for flow in selected_flows
        ),
    )
    return _read_flows(spark, output)


def _read_flows(spark: SparkSession, output: str) -> DataFrame:
    """Read `flow`, `entity_key`, `cluster` and `eps` for all completed flows under `output`."""
    stores = {
        flow: Store(spark, f"{output}/{name}") for name, flow in MAIN_FLOWS.items()
    }
    label_dfs = [
        store.read("labels").selectExpr(
            f"'{flow.name}' AS flow",
            f"string({flow.key}) AS entity_key",
            "cluster",
            "eps",
        )
        for flow, store in stores.items()
        if store.version
    ]
    if not label_dfs:
        raise FileNotFoundError(f"No flow is finished in {output}")
    return reduce(DataFrame.union, label_dfs)


def _run_flow_if_incomplete(flow: Flow, tables: Tables, location: str) -> None:
    store = Store(tables.spark, location)
    if not store.version:
        result = flow.run(tables.spark, tables)
        labels = result.labelled.withColumn("eps", lit(result.eps))
        store.commit({"labels": labels}, source=tables.describe(), **result.facts)
    elif store.details.get("source") != tables.describe():
        raise FileExistsError(
            f"{location} holds the result for another source; choose a new output"
        )
    else:
        log.info("Skipping %s, which is finished: %s", flow.name, store.details)
