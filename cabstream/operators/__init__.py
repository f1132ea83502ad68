"""DataFrame-to-DataFrame operators over rides, fares and keyed event streams."""
