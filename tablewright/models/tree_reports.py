"""Reports for inspecting fitted tree models. Output size depends on the model, not the data."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession

from tablewright.functions.numeric import all_finite, as_double
from tablewright.models.trees import TreeModel
from tablewright.session import run_concurrently
from tablewright.sources import files, local, scratch

_NODE_SCHEMA = """tree_no int, node_id int, feature string, threshold double,
    left_values array<double>, n_rows bigint, prediction double"""


def get_feature_importances(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return each feature's share of the squared-error reduction, or 0 if there are no splits."""
    importances = [0.0] * len(model.features)
    if model.regressor is not None:
        importances = model.regressor.featureImportances.toArray().tolist()
    return local.from_rows(
        spark, zip(model.features, importances), "feature string, importance double"
    )


def member_trees(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return the weight, depth, node count and leaf count of each tree in the model."""
    weighted_trees = []
    if isinstance(model.regressor, DecisionTreeRegressionModel):
        weighted_trees = [(model.regressor, 1.0)]
    elif model.regressor is not None:
        weighted_trees = zip(model.regressor.trees, model.regressor.treeWeights)
    rows = []
    for tree_no, (tree, weight) in enumerate(weighted_trees):
        n_nodes = tree.numNodes
        rows.append((tree_no, weight, tree.depth, n_nodes, (n_nodes + 1) // 2))
    return local.from_rows(
        spark, rows, "tree_no int, weight double, depth int, n_nodes int, n_leaves int"
    )


def extract_rules(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return one row per tree node, with splits expressed in the original feature values.

    The root has ``node_id`` 1, and internal node i has children 2i and 2i + 1. Rows go to
    the left child if ``feature`` is in ``left_values`` or at most ``threshold``. ``n_rows`` and
    ``prediction`` are the count and the mean target of the training rows that reach the node.
    """
    rows = []
    if model.regressor is not None:
        category_maps = model.indexer.categoryMaps if model.indexer is not None else {}
        for tree_no, nodes in _load_tree_nodes(spark, model).items():
            for node_id, node in _enumerate_nodes(nodes):
                condition = _decode_split_condition(model, category_maps, node)
                n_rows = round(node.impurityStats[0])
                prediction = node.prediction + model.origin
                rows.append((tree_no, node_id, *condition, n_rows, prediction))
    return local.from_rows(spark, sorted(rows), _NODE_SCHEMA)


def compute_loss_curve(
    model: TreeModel, train: DataFrame, test: DataFrame, label: str
) -> DataFrame:
    """Return the training and test MSE after each boosting iteration (``n_trees``)."""
    rows = []
    if model.regressor is not None:
        jobs = {
            "train": lambda: _compute_mse_per_iteration(model, train, label),
            "test": lambda: _compute_mse_per_iteration(model, test, label),
        }
        (n_train, train_mse), (n_test, test_mse) = run_concurrently(
            test.sparkSession, jobs
        ).values()
        losses = enumerate(zip(train_mse, test_mse), start=1)
        rows = [(n_trees, n_train, n_test, *loss) for n_trees, loss in losses]
    return local.from_rows(
        test.sparkSession,
        rows,
        "n_trees int, n_train bigint, n_test bigint, train_mse double, test_mse double",
    )


def _compute_mse_per_iteration(
    model: TreeModel, df: DataFrame, label: str
) -> tuple[int, list[float | None]]:
    complete_df = df.filter(all_finite([*model.features, label]))
    n_rows = complete_df.count()
    if not n_rows:
        return 0, [None] * model.regressor.getNumTrees
    eval_df = complete_df.selectExpr(
        "*", f"{as_double(label)} AS _label", "1D AS _weight"
    )
    return n_rows, model.regressor.evaluateEachIteration(
        model.with_inputs(eval_df), "squared"
    )


def _load_tree_nodes(
    spark: SparkSession, model: TreeModel
) -> dict[int, dict[int, Row]]:
    """Load nodes keyed by tree and node ID. PySpark only exposes them through a saved model."""
    model_path = scratch.unique_path(spark, "trees")
    model.regressor.save(model_path)
    files.delete_at_exit(spark, model_path)
    nodes_df = spark.read.parquet(files.join_path(model_path, "data"))
    if isinstance(model.regressor, DecisionTreeRegressionModel):
        nodes_df = nodes_df.selectExpr("0 AS treeID", "struct(*) AS nodeData")
    nodes_by_tree = defaultdict(dict)
    for tree_no, node in nodes_df.select("treeID", "nodeData").collect():
        nodes_by_tree[tree_no][node.id] = node
    return nodes_by_tree


def _enumerate_nodes(nodes: Mapping[int, Row]) -> Iterator[tuple[int, Row]]:
    stack = [(1, nodes[0])]
    while stack:
        node_id, node = stack.pop()
        yield node_id, node
        if node.leftChild >= 0:
            stack.append((2 * node_id, nodes[node.leftChild]))
            stack.append((2 * node_id + 1, nodes[node.rightChild]))


def _decode_split_condition(
    model: TreeModel, category_maps: Mapping[int, Mapping[float, int]], node: Row
) -> tuple:
    """Return a node's feature, threshold and left values, decoding bin and category indices."""
    if node.leftChild < 0:
        return None, None, None
    split = node.split
    feature, split_values = (
        model.features[split.featureIndex],
        split.leftCategoriesOrThreshold,
    )
    if split.numCategories < 0:
        edges = model.edges.get(feature)
        return (
            feature,
            edges[int(split_values[0]) - 1] if edges else split_values[0],
            None,
        )
    if category_map := category_maps.get(split.featureIndex):
        split_values = [
            value for value, index in category_map.items() if index in split_values
        ]
    return feature, None, sorted(split_values)
