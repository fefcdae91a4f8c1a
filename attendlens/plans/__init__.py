"""Jobs of (spark, feed_root) composing operators into published outputs."""
