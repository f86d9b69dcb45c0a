"""Spark-native building blocks: DataFrame in, DataFrame out."""
