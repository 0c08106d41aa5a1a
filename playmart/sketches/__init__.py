"""Approximate service-wide metrics from bounded-size sketches, where exact results would shuffle every play."""
