"""DataFrame operators shared by the jobs: current versions, photos, ordering."""
