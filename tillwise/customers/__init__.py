"""Customer analytics: segmentation, loyalty, web sessions and identity resolution."""
