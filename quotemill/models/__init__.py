"""Model fitting. Every pass over the data runs in Spark; only bounded-size parameters are collected to the driver."""
