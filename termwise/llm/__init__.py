"""Operations of a training-data pipeline over web-scale document tables."""
