"""DataFrame operators: profiling, features, segmentation, WoE, preprocessing and metrics."""
