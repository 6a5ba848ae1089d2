"""DataFrame-in, DataFrame-out transforms. None of them writes; the plans do."""
