"""Calendar occupancy and planned workload from recurring appointments."""
