"""Entity resolution: map listings to the physical homes they advertise."""
