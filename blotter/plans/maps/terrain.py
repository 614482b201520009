"""Risk terrain model: the effect of each facility kind on offense rates, controlling for the rest.

Cell counts follow a Poisson regression with a log link and one coefficient per facility kind. Cells
with the same exposures share a mean, so the likelihood needs only their cell count and report
total. Reports are aggregated to these sufficient statistics in one pass before fitting.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geometry import (
    cell_index,
    explode_neighbour_indexes,
    grid_cell,
    squared_length,
)
from blotter.operators.bounded import (
    broadcast_if_small,
    collect_at_most,
    create_literal_df,
)
from blotter.operators.fields import select_typed_fields
from blotter.sources.datasets import read_dataset
from blotter.storage import materialize

_CELL_KEYS = ["cell_x", "cell_y"]
_MAX_FACILITY_KINDS = 200
_MAX_EXPOSURE_COMBINATIONS = 200_000
_MAX_ITERATIONS = 500
_RATE_RATIO_SCHEMA = (
    "offense_group string, facility_kind string, exposed_cells long, exposed_rows long, "
    "rate_ratio double"
)


def fit_risk_terrain(
    incidents: DataFrame,
    facilities: DataFrame,
    offense_codes: DataFrame,
    beats: DataFrame,
    cell_size: int = 500,
    radius: int = 1000,
) -> DataFrame:
    """Estimate the rate ratio of exposed cells for each offense group and facility kind.

    The grid covers the bounding box of all beats, including empty cells. A cell is exposed to
    facilities within ``radius`` feet of its centre. Coefficients have a standard normal prior.
    """
    vertex_cells = beats.select(F.inline("boundary")).select(grid_cell(cell_size))
    ((min_x, max_x, min_y, max_y),) = vertex_cells.agg(
        *(agg_func(axis) for axis in _CELL_KEYS for agg_func in (F.min, F.max))
    ).collect()
    in_bounds = F.col("cell_x").between(min_x, max_x) & F.col("cell_y").between(
        min_y, max_y
    )
    exposed = materialize(
        _find_exposed_cells(facilities, cell_size, radius).filter(in_bounds)
    )
    counts = (
        select_typed_fields(incidents, ["iucr", "x", "y"])
        .join(offense_codes.select("iucr", "offense_group"), "iucr")
        .groupBy("offense_group", *grid_cell(cell_size))
        .count()
        .filter(in_bounds)
        .join(broadcast_if_small(exposed), _CELL_KEYS, "left")
        .groupBy("offense_group", "kinds")
        .sum("count")
    )
    totals = defaultdict(dict)
    for group, combo, count in collect_at_most(
        counts, _MAX_EXPOSURE_COMBINATIONS, "groups and mixes of kinds"
    ):
        totals[group][tuple(combo or ())] = count
    if not totals:
        return create_literal_df(incidents.sparkSession, [], _RATE_RATIO_SCHEMA)

    distinct_kinds = facilities.select("facility_kind").distinct()
    kinds = [
        kind
        for (kind,) in collect_at_most(
            distinct_kinds, _MAX_FACILITY_KINDS, "kinds of facility"
        )
    ]
    combo_counts = collect_at_most(
        exposed.groupBy("kinds").count(), _MAX_EXPOSURE_COMBINATIONS, "mixes of kinds"
    )
    cells_by_combo = {tuple(combo): count for combo, count in combo_counts}
    cells_by_combo[()] = (max_x - min_x + 1) * (max_y - min_y + 1) - sum(
        cells_by_combo.values()
    )
    exposures = np.array(
        [[kind in combo for kind in kinds] for combo in cells_by_combo], np.int64
    )
    cell_counts = np.array(list(cells_by_combo.values()))
    rows = []
    for group, reports_by_combo in totals.items():
        report_counts = np.array(
            [reports_by_combo.get(combo, 0) for combo in cells_by_combo]
        )
        columns = [
            cell_counts @ exposures,
            report_counts @ exposures,
            np.exp(_fit_coefficients(exposures, cell_counts, report_counts)),
        ]
        rows += [
            (group, *row)
            for row in zip(kinds, *(column.tolist() for column in columns))
        ]
    return create_literal_df(incidents.sparkSession, rows, _RATE_RATIO_SCHEMA)


def facility_risk_terrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rate ratios per offense group for each facility kind within 1,000 feet."""
    tables = ("incidents", "facilities", "offense_codes", "beats")
    return fit_risk_terrain(*(read_dataset(spark, data_dir, name) for name in tables))


def _find_exposed_cells(
    facilities: DataFrame, cell_size: int, radius: int
) -> DataFrame:
    cells = facilities.dropna(subset=["x", "y"])
    for axis in ("x", "y"):
        neighbour_index = explode_neighbour_indexes(
            cell_index(axis, cell_size), radius // cell_size + 1
        )
        cells = cells.withColumn(f"cell_{axis}", neighbour_index)
    # Double the offsets so cell centres stay integers even when the cell size is odd.
    offsets = [
        (2 * F.col(f"cell_{axis}") + 1) * cell_size - 2 * F.col(axis)
        for axis in ("x", "y")
    ]
    return (
        cells.filter(squared_length(*offsets) <= (2 * radius) ** 2)
        .groupBy(*_CELL_KEYS)
        .agg(F.sort_array(F.collect_set("facility_kind")).alias("kinds"))
    )


def _fit_coefficients(
    exposures: np.ndarray, cell_counts: np.ndarray, report_counts: np.ndarray
) -> np.ndarray:
    """Fit the coefficients by maximising the penalised likelihood with damped Newton steps."""
    design_matrix = np.column_stack([np.ones(len(cell_counts)), exposures])
    prior_precision = np.diag(np.arange(design_matrix.shape[1]) > 0)
    coefficients = np.zeros(design_matrix.shape[1])
    coefficients[0] = np.log(report_counts.sum() / cell_counts.sum())
    for _ in range(_MAX_ITERATIONS):
        means = cell_counts * np.exp(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (report_counts - means) - prior_precision @ coefficients
        )
        step = np.linalg.solve(
            design_matrix.T * means @ design_matrix + prior_precision, gradient
        )
        coefficients += step / max(1, np.abs(design_matrix @ step).max())
        if gradient @ step < 1e-14:
            return coefficients[1:]
    raise RuntimeError(
        f"the risk terrain has not settled after {_MAX_ITERATIONS} steps"
    )
