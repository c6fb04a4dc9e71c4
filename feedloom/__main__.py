from feedloom.cli import main

raise SystemExit(main())
