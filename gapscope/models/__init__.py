"""Configuration, distributed training, scoring and persistence for risk classifiers and segmentation models."""
