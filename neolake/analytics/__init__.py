"""Analytics on staged close-approach data: reports, sketches, entity resolution and models."""
