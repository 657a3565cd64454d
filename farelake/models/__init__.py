"""Models trained on trip data: tariffs, trip durations, tips, demand, rate codes and anomalies."""
