"""Model fitting: MLlib pipelines for tabular data and autoregressive estimators."""
