from stayledger.operators.groups import LARGE_GROUP_SETTING

# Force small inputs through the execution paths that large inputs use on a cluster.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    LARGE_GROUP_SETTING: "3",
}
