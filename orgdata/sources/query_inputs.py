"""Find the tables and views that a Spark SQL query references, using Spark's own parser."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def find_referenced_tables(
    spark: SparkSession, query: str, params: Mapping[str, Any]
) -> set[str]:
    """Return the lowercase table and view names that the query reads, with ``params`` bound.

    The tables need not exist yet. Columns, aliases, CTEs and database-qualified tables are
    excluded. A missing parameter or invalid syntax raises an error.
    """
    literals = spark.range(1).select(
        *[lit(value).alias(name) for name, value in params.items()]
    )
    aliases = _seq_to_list(literals._jdf.queryExecution().optimizedPlan().expressions())
    bindings = spark._jvm.PythonUtils.toScalaMap(
        {alias.name(): alias.child() for alias in aliases}
    )
    context = spark._jvm.org.apache.spark.sql.catalyst.parser.NamedParameterContext(
        bindings
    )
    parser = spark._jsparkSession.sessionState().sqlParser()
    return set(_iter_relation_names(parser.parsePlanWithParameters(query, context)))


def _iter_relation_names(plan: Any) -> Iterator[str]:
    node_type = plan.nodeName()
    if node_type == "UnresolvedRelation":
        *qualifiers, name = _seq_to_list(plan.multipartIdentifier())
        if not qualifiers:
            yield name.lower()
    elif node_type == "PlanWithUnresolvedIdentifier":
        yield plan.identifierExpr().toString().strip("`").lower()

    # A CTE shadows any table of the same name in later CTEs and in the main query.
    ctes_in_scope: set[str] = set()
    for child in (*_seq_to_list(plan.innerChildren()), *_seq_to_list(plan.children())):
        is_cte = node_type == "UnresolvedWith" and not child.equals(plan.child())
        defined_names = {child.alias().lower()} if is_cte else set()
        if is_cte and plan.allowRecursion():
            ctes_in_scope |= defined_names
        yield from set(_iter_relation_names(child)) - ctes_in_scope
        ctes_in_scope |= defined_names


def _seq_to_list(scala_seq: Any) -> list[Any]:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
