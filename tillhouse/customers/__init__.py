"""Customer analytics: growth, profiles, identity resolution, segmentation and loyalty."""
