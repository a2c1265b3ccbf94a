"""Column names for the node tables: raw metrics, derived measures and model features."""

COUNT_COLUMNS = (
    "demand_selection",
    "total_cardinality_oh",
    "demand_contr_avail",
    "no_demand_avail",
)

LOSS_DRIVERS = (
    "network_doc_lt7_pct",
    "network_doc_gt7_inv_lt7",
    "feeder_instock_loss_pct",
    "mix_change_pct",
    "non_sort_loss_pct",
    "s3p_registration_pct",
)

# The loss drivers that add up to the total loss.
SUMMED_LOSS_DRIVERS = tuple(
    name for name in LOSS_DRIVERS if name != "network_doc_gt7_inv_lt7"
)

PERCENTAGE_COLUMNS = ("gap_pct", *LOSS_DRIVERS)
RAW_METRIC_COLUMNS = (*COUNT_COLUMNS, *PERCENTAGE_COLUMNS)

RATIO_COLUMNS = ("avail_rate", "demand_coverage", "no_demand_ratio")
MEASURE_COLUMNS = (*RATIO_COLUMNS, "total_loss_pct")

# Model features, in the order used by every vector, scaler and saved model.
FEATURE_COLUMNS = (*RATIO_COLUMNS, *LOSS_DRIVERS, "total_loss_pct")

NODE_KEY = ("node",)
SNAPSHOT_KEY = ("node", "week_start")

# Cluster label for rows that are not assigned to any cluster.
NOISE_LABEL = -1

# Classifiers used in an experiment, in report order.
CLASSIFIER_NAMES = (
    "random_forest",
    "logistic_regression",
    "softmax_boosting",
    "network_early_stop",
    "network_step_decay",
    "boosted_trees",
)
