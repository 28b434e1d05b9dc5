"""DataFrame-to-DataFrame steps shared by the jobs: decoding, routing, latest-value folds and skew-safe ordered scans."""
