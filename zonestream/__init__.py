"""Spark-native geofencing and location events over tables and streams."""
