"""carelake: readmission-risk analytics on Spark.

Quality-gated ingestion, a star schema and readmission marts, cohort analytics, statistics,
model evaluation and training, batch and streaming scoring, similarity search and text
retrieval over encounter tables and event streams, all as DataFrame and Spark SQL jobs.
"""
