"""Classifiers that score DataFrames directly using saved forest models, MLlib pipelines or ONNX files."""
