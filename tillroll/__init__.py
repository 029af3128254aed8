"""tillroll: a Spark-native retail order analytics pipeline (raw feeds to star schema and KPIs)."""
