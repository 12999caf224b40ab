"""Solving the sparse linear systems that arise when items are tied together through groups."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillworks.operators.skew import repeated_join
from tillworks.sources.workspace import materialize_with_metrics

MAX_ITERATIONS = 500


def solve(items: DataFrame, links: DataFrame, tolerance: float) -> DataFrame:
    """Solve ``(D - M M') x = b`` for a positive definite system, adding ``x`` to the items.

    ``items`` holds ``item``, its ``diagonal`` entry of D and its ``target`` in b. ``links`` is a
    stored table of the entries of M: ``item``, ``group`` and ``weight``. Values travel from
    items to groups and back, so a step costs one row per link and the item pairs of ``M M'``
    are never formed. Links and values grow with the data, so neither is ever broadcast. No
    residual of the result exceeds ``tolerance``.
    """
    links = links.select("item", "group", "weight")
    weighted = expr("sum(weight * value) AS value")
    with repeated_join(links, ["item"]) as to_groups, repeated_join(
        links, ["group"]
    ) as to_items:

        def with_response(state: DataFrame) -> DataFrame:
            sent = to_groups(state.selectExpr("item", "residual / diagonal AS value"))
            returned = (
                to_items(sent.groupBy("group").agg(weighted))
                .groupBy("item")
                .agg(weighted)
            )
            response = expr("residual - zeroifnull(value) AS response")
            joined = state.join(returned.hint("merge"), "item", "left")
            return joined.select(*state.columns, response)

        return _conjugate_gradients(items, with_response, tolerance)


def _conjugate_gradients(
    items: DataFrame, with_response: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """The conjugate gradient method, scaled by the diagonal, in the form of Chronopoulos and Gear.

    ``with_response`` adds the system's matrix times the scaled residual. In this form all inner
    products of a step can be taken while its vectors are written, so a step is a single action.
    """
    start = ["0d AS x", "target AS residual", "0d AS direction", "0d AS effect"]
    state = items.selectExpr("*", *start)
    step_size = None
    last_norm = None
    for _ in range(MAX_ITERATIONS):
        state, measured = materialize_with_metrics(
            with_response(state),
            worst=expr("zeroifnull(max(abs(residual)))"),
            norm=expr("sum(residual * residual / diagonal)"),
            energy=expr("sum(response * residual / diagonal)"),
        )
        if measured["worst"] <= tolerance:
            return state.select(*items.columns, "x")
        norm = measured["norm"]
        energy = measured["energy"]
        momentum = norm / last_norm if last_norm else 0.0
        step_size = (
            norm / (energy - momentum * norm / step_size)
            if last_norm
            else norm / energy
        )
        last_norm = norm
        state = state.selectExpr(
            *items.columns,
            f"residual / diagonal + {momentum}d * direction AS direction",
            f"response + {momentum}d * effect AS effect",
            "x",
            "residual",
        ).withColumns(
            {
                "x": expr(f"x + {step_size}d * direction"),
                "residual": expr(f"residual - {step_size}d * effect"),
            }
        )
    raise ArithmeticError(f"The system did not settle within {MAX_ITERATIONS} steps")
