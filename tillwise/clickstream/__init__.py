"""Sessions and tracker events: storage, funnels, journeys and attribution."""
