"""DataFrame-to-DataFrame transforms: deduplication, upserts, marts, quality
rules, history and change-stream decoding."""
