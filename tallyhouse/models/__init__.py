"""Models fitted on the cluster, where the fixed rules and bands fall short."""
