"""DataFrame -> DataFrame building blocks of the topic-modelling jobs."""
